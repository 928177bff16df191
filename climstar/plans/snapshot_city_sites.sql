-- The landed copy equals the latest snapshot.
SELECT city_id, city, country, latitude, longitude FROM city_sites
