"""DuckDB SQL reference queries for `places`, using brute force over all pairs of points."""

RESTAURANTS = "SELECT * FROM businesses WHERE contains(categories, 'Restaurants')"

DISTINCT_REVIEWS = "SELECT DISTINCT * FROM reviews"

RESTAURANT_CUISINES = f"""
SELECT DISTINCT business_id, trim(label, ' ') AS cuisine
FROM (SELECT business_id, unnest(string_split(categories, ',')) AS label FROM ({RESTAURANTS}))
WHERE trim(label, ' ') NOT IN ('', 'Restaurants')"""

_POINTS = f"""
SELECT business_id, latitude, longitude FROM ({RESTAURANTS})
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"""

_HAVERSINE_KM = """2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""


def clusters_by_radius_sql(*radii: float) -> str:
    """Build SQL that assigns every restaurant a DBSCAN cluster and role for each radius."""
    return f"""
WITH RECURSIVE
points AS (SELECT *, unnest({list(radii)}::DOUBLE[]) AS radius FROM ({_POINTS})),
neighbors AS (
    SELECT a.radius, a.business_id, b.business_id AS other
    FROM points a JOIN points b ON a.radius = b.radius
    WHERE (a.latitude - b.latitude) * (a.latitude - b.latitude)
        + (a.longitude - b.longitude) * (a.longitude - b.longitude) <= a.radius * a.radius),
cores AS (SELECT radius, business_id FROM neighbors GROUP BY ALL HAVING count(*) >= 100),
to_core AS (
    SELECT n.* FROM neighbors n JOIN cores c ON c.radius = n.radius AND c.business_id = n.other),
core_edges AS (SELECT * FROM to_core JOIN cores USING (radius, business_id)),
reached AS (
    SELECT radius, business_id, business_id AS start
    FROM core_edges GROUP BY radius, business_id HAVING min(other) = business_id
    UNION
    SELECT radius, other, start FROM reached JOIN core_edges USING (radius, business_id)),
numbered AS (
    SELECT radius, business_id AS other,
           dense_rank() OVER (PARTITION BY radius ORDER BY min(start)) - 1 AS cluster
    FROM reached GROUP BY radius, business_id),
members AS (
    SELECT radius, business_id, min(cluster) AS cluster, bool_or(other = business_id) AS is_core
    FROM to_core JOIN numbered USING (radius, other) GROUP BY ALL)
SELECT points.*, coalesce(cluster, -1)::INT AS cluster,
       CASE WHEN is_core THEN 'core' WHEN NOT is_core THEN 'border' ELSE 'noise' END AS role
FROM points LEFT JOIN members USING (radius, business_id)"""


def _nearest_places_sql(points: str, key: str) -> str:
    return f"""
SELECT {key}, place_id, state, {_HAVERSINE_KM} AS distance_km
FROM {points} a, gazetteer b WHERE distance_km <= 150
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY distance_km, place_id) = 1"""


GEO_CLUSTERS = f"SELECT business_id, cluster, role FROM ({clusters_by_radius_sql(1)})"

_RADII = [0.125, 0.25, 0.5, 1, 2]

CLUSTER_RADIUS_SWEEP = f"""
SELECT radius,
       count(DISTINCT cluster) FILTER (cluster >= 0) AS cluster_count,
       count(*) FILTER (role = 'core') AS core_count,
       count(*) FILTER (role = 'border') AS border_count,
       count(*) FILTER (role = 'noise') AS noise_count,
       coalesce(max(members) FILTER (cluster >= 0), 0) AS largest_cluster
FROM (SELECT unnest({_RADII}::DOUBLE[]) AS radius)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY radius, cluster) AS members
           FROM ({clusters_by_radius_sql(*_RADII)})) USING (radius)
GROUP BY radius"""

_CITY_CTES = f"""
clustered AS MATERIALIZED ({clusters_by_radius_sql(1)}),
centers AS (
    SELECT cluster, count(*) AS restaurant_count, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM clustered WHERE cluster >= 0 GROUP BY cluster),
cities AS (
    SELECT cluster, restaurant_count, latitude AS center_lat, longitude AS center_lon, place_id,
           coalesce(state, replace(printf('%.4f,%.4f', latitude, longitude), '-0.0000', '0.0000'))
               AS location,
           state IS NOT NULL AS resolved
    FROM centers LEFT JOIN ({_nearest_places_sql("centers", "cluster")}) USING (cluster))"""

CLUSTER_LOCATIONS = f"WITH {_CITY_CTES} SELECT * FROM cities"

UNRESOLVED_LOCATIONS = f"""
WITH {_CITY_CTES}
SELECT cluster, location, center_lat, center_lon, restaurant_count FROM cities WHERE NOT resolved"""

RESTAURANT_LOCATIONS = f"""
WITH {_CITY_CTES}
SELECT business_id, categories, r.latitude, r.longitude, coalesce(cluster, -1) AS cluster, location,
       coalesce(resolved, false) AS resolved, center_lat, center_lon
FROM ({RESTAURANTS}) r LEFT JOIN clustered USING (business_id) LEFT JOIN cities USING (cluster)"""

GEOCODE_RESTAURANTS = f"""
SELECT business_id, place_id, state, distance_km
FROM ({RESTAURANTS}) LEFT JOIN ({_nearest_places_sql(f"({_POINTS})", "business_id")}) USING (business_id)"""

NEAREST_RESTAURANTS = f"""
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY round(distance_km, 6), neighbor_id)::INT AS rank,
       neighbor_id, distance_km
FROM (SELECT a.business_id, b.business_id AS neighbor_id, {_HAVERSINE_KM} AS distance_km
      FROM ({_POINTS}) a, ({_POINTS}) b)
WHERE business_id != neighbor_id AND distance_km <= 5
QUALIFY rank <= 5"""

BUSINESS_IDS = f"""
SELECT business_id FROM ({RESTAURANT_LOCATIONS})
WHERE location = 'Nevada' AND regexp_matches(categories, 'Italian')"""

REQUESTED_BUSINESS_IDS = f"""
SELECT DISTINCT cuisine, location, business_id
FROM (SELECT DISTINCT cuisine, location FROM recommendation_requests)
JOIN ({RESTAURANT_LOCATIONS}) USING (location)
WHERE try(regexp_matches(categories, cuisine))"""

CUISINE_REVIEWS = f"""
SELECT DISTINCT review_id, user_id, business_id, text FROM reviews
WHERE business_id IN (SELECT business_id FROM ({RESTAURANTS}) WHERE regexp_matches(categories, 'Italian'))"""

SELECT_REVIEWS = f"""
SELECT DISTINCT review_id, user_id, business_id, text FROM reviews WHERE business_id IN ({BUSINESS_IDS})"""

MARKET_OVERVIEW = f"""
SELECT location, cuisine, count(DISTINCT business_id) AS restaurant_count, count(review_id) AS review_count,
       count(DISTINCT user_id) AS user_count, avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars
FROM ({RESTAURANT_LOCATIONS}) JOIN ({RESTAURANT_CUISINES}) USING (business_id)
LEFT JOIN ({DISTINCT_REVIEWS}) USING (business_id)
WHERE location IS NOT NULL GROUP BY ALL"""

AVERAGE_RATING_BASELINE = f"""
SELECT cuisine,
       row_number() OVER (
           PARTITION BY cuisine ORDER BY round(avg(stars), 9) DESC, count(*) DESC, business_id)::INT AS rank,
       business_id, count(*) AS review_count, avg(stars) AS mean_stars
FROM ({RESTAURANT_CUISINES}) JOIN ({DISTINCT_REVIEWS}) USING (business_id)
WHERE stars BETWEEN 1 AND 5 GROUP BY cuisine, business_id QUALIFY rank <= 5"""

EXACT_CUISINE_AUDIENCE = f"""
SELECT cuisine, period, count(DISTINCT user_id) AS user_count
FROM (SELECT *, unnest([strftime(make_timestamp(epoch_us(posted_at)), '%Y'), 'all']) AS period FROM reviews)
JOIN ({RESTAURANT_CUISINES}) USING (business_id)
WHERE user_id IS NOT NULL GROUP BY ALL"""
