"""Expected results of several jobs, stated as SQL in the DuckDB dialect.

Each constant is an independent statement of one job's result over the raw
tables registered as views under their names; tests run it in DuckDB and
compare with the Spark job.  The grid arithmetic is written out in the
same order of operations as the Spark expressions.
"""

from __future__ import annotations

import math

from tessera.spec import DEFAULT_CELL_AREAS


def level_rows_cte(table: str, where: str = "TRUE", zooms=range(0, 13), step_seconds: int = 3600,
                   payload=("vessel_id", "flag", "gear", "hours", "point_id"), name="levels") -> str:
    """CTE `name` with level rows (zoom, pos, cell, htime, lat, lon, timestamp, payload...)."""
    zl = ", ".join(str(z) for z in zooms)
    sides = ", ".join(repr(math.sqrt(a) / 111320.0) for a in DEFAULT_CELL_AREAS)
    cols = ", ".join(payload)
    return f"""
_pts AS (
  SELECT {cols}, "timestamp" AS _ts,
         CASE WHEN _lat = 0 THEN 1e-8 ELSE _lat END AS lat,
         CASE WHEN _lon = 0 THEN 1e-8 ELSE _lon END AS lon
  FROM (SELECT *, least(greatest(lat, -85.051128), 85.051128) AS _lat,
               least(greatest(lon, -180.0::DOUBLE), 180.0::DOUBLE) AS _lon
        FROM {table}
        WHERE ({where}) AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
          AND "timestamp" IS NOT NULL)
),
_z AS (SELECT *, unnest([{zl}]) AS zoom FROM _pts),
_n AS (SELECT *, pow(2.0::DOUBLE, zoom) AS n, list_extract([{sides}], zoom + 1) AS side FROM _z),
_t AS (SELECT *,
         least(greatest(floor(((lon + 180.0::DOUBLE) / 360.0::DOUBLE) * n), 0), n - 1) AS x,
         least(greatest(floor(((1.0::DOUBLE - ln(tan((lat * pi()) / 180.0::DOUBLE)
               + 1.0::DOUBLE / cos((lat * pi()) / 180.0::DOUBLE)) / pi()) / 2.0::DOUBLE) * n), 0), n - 1) AS y
       FROM _n),
_b AS (SELECT *,
         (x / n) * 360.0::DOUBLE - 180.0::DOUBLE AS west,
         ((x + 1) / n) * 360.0::DOUBLE - 180.0::DOUBLE AS east,
         (180.0::DOUBLE / pi()) * atan(sinh(pi() - (2.0::DOUBLE * pi() * y) / n)) AS north,
         (180.0::DOUBLE / pi()) * atan(sinh(pi() - (2.0::DOUBLE * pi() * (y + 1)) / n)) AS south
       FROM _t),
_g AS (SELECT *, ceil((north - south) / side) AS rows, ceil((east - west) / side) AS cols FROM _b),
_d AS (SELECT *, (north - south) / rows AS d_lat, (east - west) / cols AS d_lon FROM _g),
{name} AS (
  SELECT zoom::INTEGER AS zoom, (x + y * n)::BIGINT AS pos,
         (least(greatest(floor((lon - west) / d_lon), 0), cols - 1)
          + least(greatest(floor((lat - south) / d_lat), 0), rows - 1) * cols)::INTEGER AS cell,
         epoch_ms(_ts) // {step_seconds * 1000} AS htime, lat, lon, epoch_ms(epoch_ms(_ts)) AS "timestamp",
         x::INTEGER AS x, y::INTEGER AS y, {cols}
  FROM _d)"""


AIS_WHERE = "source = 'ais'"
VMS_WHERE = "source = 'vms'"

HOURLY_HEATMAP_SQL = f"""WITH {level_rows_cte('fishing_positions', AIS_WHERE, [2])}
SELECT pos, cell, htime, sum(hours) AS count FROM levels GROUP BY pos, cell, htime"""

TOTAL_HEATMAP_2024_SQL = f"""WITH {level_rows_cte('fishing_positions', AIS_WHERE, [4])}
SELECT pos, cell, sum(hours) AS count FROM levels
WHERE "timestamp" BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59.999'
GROUP BY pos, cell"""

RANGE_TOTAL_SQL = f"""WITH {level_rows_cte('fishing_positions', AIS_WHERE, [4])}
SELECT pos, cell, sum(hours) AS count FROM levels
WHERE "timestamp" BETWEEN TIMESTAMP '2023-03-05 06:30:00' AND TIMESTAMP '2024-11-17 18:45:00'
GROUP BY pos, cell"""

PUBLISHED_LEGEND_SQL = f"""WITH {level_rows_cte('fishing_positions', AIS_WHERE)},
cells AS (SELECT zoom, pos, cell, sum(hours) AS value FROM levels GROUP BY ALL),
years AS (SELECT zoom, count(DISTINCT year("timestamp"))::INTEGER AS partitions FROM levels GROUP BY zoom)
SELECT zoom::INTEGER AS zoom, count(DISTINCT pos) AS tiles, count(*) AS cells, max(value) AS max, min(value) AS min, avg(value) AS avg,
       list_extract([{', '.join(map(repr, DEFAULT_CELL_AREAS))}], zoom + 1)::DOUBLE AS area, any_value(partitions) AS partitions
FROM cells JOIN years USING (zoom) GROUP BY zoom"""

VMS_MEASURES_SQL = f"""WITH {level_rows_cte('fishing_positions', VMS_WHERE, [3])}
SELECT pos, cell, htime, sum(hours) AS count, count(vessel_id) AS positions FROM levels GROUP BY pos, cell, htime"""

TEN_DAY_HEATMAP_SQL = f"""WITH {level_rows_cte('fishing_positions', AIS_WHERE, [2])}
SELECT pos, cell, htime * 3600 // 864000 AS bucket, sum(hours) AS count FROM levels GROUP BY ALL"""

HOURS_SPREAD_SQL = f"""WITH {level_rows_cte('fishing_positions', AIS_WHERE, [3])}
SELECT pos, cell, count(hours) AS n, stddev_samp(hours) AS hours_stddev, var_samp(hours) AS hours_variance
FROM levels GROUP BY pos, cell"""

DOMINANT_FLAG_SQL = f"""WITH {level_rows_cte('fishing_positions', AIS_WHERE, [2])},
counted AS (SELECT pos, cell, htime * 3600 // 86400 AS day, flag, count(*) AS c FROM levels
            WHERE flag IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY pos, cell, day ORDER BY c DESC, flag COLLATE "binary") AS r
           FROM counted),
keys AS (SELECT DISTINCT pos, cell, htime * 3600 // 86400 AS day FROM levels)
SELECT k.pos, k.cell, k.day, r.flag FROM keys k LEFT JOIN ranked r
  ON r.pos = k.pos AND r.cell = k.cell AND r.day = k.day AND r.r = 1"""

LAYER_CELL_VALUES_SQL = f"""WITH {level_rows_cte('fishing_positions', "source IN ('ais', 'vms')", range(13),
                                                  payload=('vessel_id', 'flag', 'gear', 'hours', 'point_id', 'source'))}
SELECT CASE source WHEN 'ais' THEN 'fishing_ais_v3' ELSE 'fishing_vms_v1' END AS dataset_id,
       zoom, pos, cell, htime, sum(hours) AS value
FROM levels GROUP BY ALL"""

MERGED_LAYER_SQL = f"""WITH {level_rows_cte('fishing_positions', "source IN ('ais', 'vms')", [2],
                                             payload=('vessel_id', 'flag', 'gear', 'hours', 'point_id', 'source'))},
per AS (SELECT source, pos, cell, htime, sum(hours) AS s, max(hours) AS m, count(*) AS c FROM levels GROUP BY ALL)
SELECT pos, cell, htime, sum(s) AS value_sum, sum(m) AS value_max, sum(c)::BIGINT AS value_count
FROM per GROUP BY pos, cell, htime"""

ALIGNED_LAYERS_SQL = f"""WITH {level_rows_cte('fishing_positions', "source IN ('ais', 'vms')", [2],
                                               payload=('vessel_id', 'flag', 'gear', 'hours', 'point_id', 'source'))}
SELECT pos, cell, htime * 3600 // 86400 AS day,
       [coalesce(sum(hours) FILTER (WHERE source = 'ais'), 0.0), coalesce(sum(hours) FILTER (WHERE source = 'vms'), 0.0)] AS "values"
FROM levels GROUP BY ALL"""

CLAMPED_POSITIONS_SQL = """
SELECT point_id,
  CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN NULL
       WHEN least(greatest(lat, -85.051128), 85.051128) = 0 THEN 1e-8
       ELSE least(greatest(lat, -85.051128), 85.051128) END AS lat_c,
  CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN NULL
       WHEN least(greatest(lon, -180.0::DOUBLE), 180.0::DOUBLE) = 0 THEN 1e-8
       ELSE least(greatest(lon, -180.0::DOUBLE), 180.0::DOUBLE) END AS lon_c
FROM fishing_positions"""

TIME_BUCKETS_SQL = """
SELECT point_id, epoch_ms("timestamp") // 3600000 AS htime_hour, epoch_ms("timestamp") // 86400000 AS htime_day,
       epoch_ms("timestamp") // 864000000 AS htime_10days
FROM fishing_positions"""

POSITION_TILES_SQL = f"""WITH {level_rows_cte('fishing_positions', 'TRUE', [5, 12])}
SELECT point_id, zoom, x, y, pos FROM levels"""

INGEST_COUNTS_SQL = """
WITH v AS (
  SELECT source,
    (lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR "timestamp" IS NULL) AS rejected,
    (lon < -180 OR lon > 180 OR lat < -85.051128 OR lat > 85.051128 OR lat = 0 OR lon = 0) AS moved
  FROM fishing_positions)
SELECT source, count(*) AS rows_read, count(*) FILTER (WHERE rejected) AS rows_rejected,
       count(*) FILTER (WHERE NOT rejected AND moved) AS rows_clamped,
       count(*) - count(*) FILTER (WHERE rejected) - count(*) FILTER (WHERE NOT rejected AND moved) AS rows_ok
FROM v GROUP BY source"""

VESSEL_HOURS_IN_CELLS_SQL = f"""WITH {level_rows_cte('fishing_positions', "source IN ('ais', 'vms')", [1],
                                                      payload=('vessel_id', 'flag', 'gear', 'hours', 'point_id', 'source'))}
SELECT CASE source WHEN 'ais' THEN 'fishing_ais_v3' ELSE 'fishing_vms_v1' END AS dataset_id, vessel_id,
       sum(hours) AS hours
FROM levels
WHERE pos = 0 AND cell % 90 BETWEEN 20 AND 60 AND cell // 90 BETWEEN 10 AND 40
GROUP BY ALL"""

TOP_VESSELS_SQL = f"""WITH t AS ({VESSEL_HOURS_IN_CELLS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY hours DESC NULLS LAST,
                                   vessel_id ASC NULLS LAST)::INTEGER AS rank FROM t)
SELECT dataset_id, rank, vessel_id, hours FROM r WHERE rank <= 10"""

LEGEND_LAYERS_ALL_ZOOMS_SQL = f"""WITH {level_rows_cte('fishing_positions', "source IN ('ais', 'vms')", range(13),
                                                        payload=('vessel_id', 'flag', 'gear', 'hours', 'point_id', 'source'))},
g AS (SELECT source, zoom, pos, cell, htime, sum(hours) AS v FROM levels GROUP BY ALL),
s AS (SELECT source, zoom, max(v) AS mx, min(v) AS mn, avg(v) AS av FROM g GROUP BY ALL),
m AS (SELECT * FROM (VALUES (0, 'ais'), (0, 'vms'), (1, 'vms')) t(layer, source))
SELECT m.layer::INTEGER AS layer, s.zoom, sum(mx) AS max, sum(mn) AS min, sum(av) AS avg,
       list_extract([{', '.join(repr(float(a)) for a in DEFAULT_CELL_AREAS)}], s.zoom + 1) AS area
FROM s JOIN m USING (source) GROUP BY m.layer, s.zoom"""

MEDIAN_CELL_VALUES_SQL = f"""WITH {level_rows_cte('fishing_positions', AIS_WHERE, range(13))},
g AS (SELECT zoom, pos, cell, htime, sum(hours) AS v FROM levels GROUP BY ALL)
SELECT zoom, median(v) AS median, count(v) AS groups FROM g GROUP BY zoom"""

EFFORT_TOTALS_SQL = """
WITH e AS (SELECT make_timestamp(epoch_us("timestamp")) AS ts, value FROM monthly_effort)
SELECT 'timestamp' AS grain, ts AS period_start, sum(value) AS total FROM e GROUP BY 2
UNION ALL
SELECT 'month', date_trunc('month', ts), sum(value) FROM e GROUP BY 2
UNION ALL
SELECT 'year', date_trunc('year', ts), sum(value) FROM e GROUP BY 2"""

REGRID_SQUARE_SQL = f"""WITH {level_rows_cte('fishing_positions', AIS_WHERE, [3])}
SELECT pos, (floor((cell // 128) / 4.0) * 32 + floor((cell % 128) / 4.0))::BIGINT AS new_cell,
       sum(hours) AS hours, count(*) AS rows
FROM levels GROUP BY ALL"""

SCALED_HOURLY_SQL = f"""WITH {level_rows_cte('fishing_positions', AIS_WHERE, [2])}
SELECT pos, cell, htime,
       coalesce(((trunc(sum(hours::DECIMAL(18, 6)) * 100))::BIGINT % 4294967296 + 4294967296) % 4294967296, 0) AS scaled
FROM levels GROUP BY pos, cell, htime"""

HOURS_CHANGE_SQL = f"""WITH {level_rows_cte('fishing_positions', AIS_WHERE)},
r AS (SELECT zoom, pos, cell, CASE WHEN isnan(hours) THEN 0 ELSE coalesce(hours, 0) END::DECIMAL(18, 6) AS h,
             "timestamp" BETWEEN TIMESTAMP '2023-03-05 06:30:00' AND TIMESTAMP '2023-09-17 17:59:59.999' AS earlier,
             "timestamp" BETWEEN TIMESTAMP '2024-03-05 06:30:00' AND TIMESTAMP '2024-09-17 17:59:59.999' AS later FROM levels)
SELECT zoom, pos, cell, coalesce(sum(h) FILTER (WHERE earlier), 0)::DOUBLE AS earlier_hours, coalesce(sum(h) FILTER (WHERE later), 0)::DOUBLE AS later_hours,
       (coalesce(sum(h) FILTER (WHERE later), 0) - coalesce(sum(h) FILTER (WHERE earlier), 0))::DOUBLE AS change
FROM r WHERE earlier OR later GROUP BY ALL"""
