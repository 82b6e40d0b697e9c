"""SQL building blocks stating the shared pairing rules for DuckDB checks.

They spell out, independently of the Spark jobs, which cells count: the latest
delivery per cell, NaN read as null, and usable pairs (one input and one target
file per member, domain and year, both listing u10 and v10, equal coordinate
sets, in a domain whose static points agree with its axes).
"""

# Latest delivery of each cell of each file, NaN read as null.
LATEST_CELLS_CTE = """
latest AS (
  SELECT file_id, valid_time, latitude, longitude,
         CASE WHEN isnan(u10) THEN NULL ELSE u10 END AS u10,
         CASE WHEN isnan(v10) THEN NULL ELSE v10 END AS v10,
         CASE WHEN isnan(t2m) THEN NULL ELSE t2m END AS t2m,
         arrived_at
  FROM (SELECT *, row_number() OVER (PARTITION BY file_id, valid_time, latitude, longitude
                                     ORDER BY arrived_at DESC) AS rn
        FROM field_cells) WHERE rn = 1
)"""

# Usable pairs and their aligned cells with static position and land mask.
USABLE_CELLS_CTES = LATEST_CELLS_CTE + """,
fcount AS (
  SELECT member, domain, year,
         count(*) FILTER (WHERE role = 'input') AS n_in,
         count(*) FILTER (WHERE role = 'target') AS n_tg,
         max(file_id) FILTER (WHERE role = 'input') AS in_id,
         max(file_id) FILTER (WHERE role = 'target') AS tg_id,
         bool_and(list_contains(variables, 'u10') AND list_contains(variables, 'v10'))
           FILTER (WHERE role IN ('input', 'target')) AS wind_ok
  FROM grid_files GROUP BY member, domain, year
),
coords AS (SELECT DISTINCT file_id, valid_time, latitude, longitude FROM field_cells),
ic AS (SELECT p.member, p.domain, p.year, c.valid_time, c.latitude, c.longitude
       FROM fcount p JOIN coords c ON c.file_id = p.in_id WHERE p.n_in = 1 AND p.n_tg = 1),
tc AS (SELECT p.member, p.domain, p.year, c.valid_time, c.latitude, c.longitude
       FROM fcount p JOIN coords c ON c.file_id = p.tg_id WHERE p.n_in = 1 AND p.n_tg = 1),
cmp AS (
  SELECT coalesce(ic.member, tc.member) AS member, coalesce(ic.domain, tc.domain) AS domain,
         coalesce(ic.year, tc.year) AS year,
         count(*) FILTER (WHERE tc.member IS NULL) AS input_only,
         count(*) FILTER (WHERE ic.member IS NULL) AS target_only
  FROM ic FULL JOIN tc ON ic.member = tc.member AND ic.domain = tc.domain AND ic.year = tc.year
       AND ic.valid_time = tc.valid_time AND ic.latitude = tc.latitude
       AND ic.longitude = tc.longitude
  GROUP BY 1, 2, 3
),
bad_domain AS (
  SELECT DISTINCT g.domain FROM grid_points g JOIN grid_domains d ON g.domain = d.domain
  WHERE g.latitude <> d.lat_north - g.y * d.step_deg
     OR g.longitude <> d.lon_west + g.x * d.step_deg
),
usable AS (
  SELECT p.member, p.domain, p.year, p.in_id, p.tg_id,
         CASE p.year WHEN 1940 THEN 'train' WHEN 1941 THEN 'val' WHEN 1942 THEN 'test' END
           AS split
  FROM fcount p LEFT JOIN cmp USING (member, domain, year)
  WHERE p.n_in = 1 AND p.n_tg = 1 AND p.wind_ok
    AND coalesce(cmp.input_only, 0) = 0 AND coalesce(cmp.target_only, 0) = 0
    AND p.domain IN (SELECT domain FROM grid_domains)
    AND p.domain NOT IN (SELECT domain FROM bad_domain)
),
pcells AS (
  SELECT u.member, u.domain, u.year, u.split, a.valid_time, a.latitude, a.longitude,
         a.u10 AS u10_in, a.v10 AS v10_in, b.u10 AS u10_target, b.v10 AS v10_target
  FROM usable u
  JOIN latest a ON a.file_id = u.in_id
  JOIN latest b ON b.file_id = u.tg_id AND b.valid_time = a.valid_time
       AND b.latitude = a.latitude AND b.longitude = a.longitude
),
spoint AS (
  SELECT domain, latitude, longitude, arg_min(y, point_id) AS y, arg_min(x, point_id) AS x,
         arg_min(land_mask, point_id) AS land_mask
  FROM grid_points GROUP BY domain, latitude, longitude
),
scells AS (
  SELECT c.*, s.y, s.x, s.land_mask
  FROM pcells c JOIN spoint s USING (domain, latitude, longitude)
)"""
