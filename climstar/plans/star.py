"""Star schema: country and city dimensions, three detail dimensions and the fact.

The fact aligns the three reading levels by month and country, keeping the
readings of every side that find no partner.  Adaptive execution cannot split
skewed partitions of a full outer join, so each full join is written as a left
join from the larger side plus an anti join for the unmatched rows of the
smaller side; small sides become broadcasts and a hot (month, country) key is
split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climstar.operators.keys import dense_index, resume_keys
from climstar.plans.cleaning import GLOBAL_COLUMNS
from climstar.session import stored


def country_names_seen(clean_sites: DataFrame, clean_country: DataFrame) -> DataFrame:
    """Distinct non-NULL country texts of the cities and the country readings,
    compared exactly (no trimming, case kept)."""
    names = (clean_sites.select("country")
             .unionByName(clean_country.select("country"))
             .where(F.col("country").isNotNull())
             .distinct())
    return names


def country_keys(names: DataFrame, existing: DataFrame | None = None, next_id: int = 0) -> DataFrame:
    """(country, country_id) for every name: stored names keep their ids, new
    names get ``next_id, next_id + 1, ...`` in binary name order."""
    fresh = resume_keys(names, ["country"], existing, "country_id", next_id)
    if existing is None:
        return fresh
    return existing.select("country", "country_id").unionByName(fresh)


def build_country_dimension(clean_sites: DataFrame, clean_country: DataFrame,
                            lookup: DataFrame, existing: DataFrame | None = None,
                            next_id: int = 0) -> DataFrame:
    """Country dimension: country, country_id, display_name.

    A name with several lookup entries gives one row per entry with the same
    id; a name without one gives a single row with NULL display name.
    """
    keys = country_keys(country_names_seen(clean_sites, clean_country), existing, next_id)
    names = lookup.select("country", F.col("full_name").alias("display_name"))
    return (keys.join(names, on="country", how="left")
            .select("country", "country_id", "display_name"))


def country_ids(country_dim: DataFrame) -> DataFrame:
    """One (country, country_id) per name, whatever the display names."""
    return country_dim.select("country", "country_id").distinct()


def build_city_dimension(clean_sites: DataFrame) -> DataFrame:
    """City dimension: city, latitude, longitude, city_id (no country)."""
    return clean_sites.select("city", "latitude", "longitude", "city_id")


def country_detail_rows(clean_country: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Country readings with their country id and date (for the fact)."""
    return (clean_country.join(country_ids(country_dim), on="country", how="inner")
            .select(F.col("row_index").alias("country_detail_id"), "avg_temp",
                    "avg_temp_unc", "country_id", "dt"))


def build_country_detail(clean_country: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Country detail: country_detail_id, avg_temp, avg_temp_unc, country_id."""
    return country_detail_rows(clean_country, country_dim).drop("dt")


def city_detail_rows(clean_city: DataFrame, clean_sites: DataFrame,
                     country_dim: DataFrame) -> DataFrame:
    """Readings of known cities with their city's country id and the date."""
    # Stored, so that Spark knows how few they are and leaves the readings where they lie.
    cities = stored(clean_sites.select("city_id", "country")
                    .join(country_ids(country_dim), on="country", how="left")
                    .select("city_id", "country_id"), "city-countries")
    return (clean_city.join(cities, on="city_id", how="inner")
            .select("city_id", F.col("row_index").alias("city_detail_id"), "avg_temp",
                    "avg_temp_unc", "country_id", "dt"))


def build_city_detail(clean_city: DataFrame, clean_sites: DataFrame,
                      country_dim: DataFrame) -> DataFrame:
    """City detail: city_id, city_detail_id, avg_temp, avg_temp_unc, country_id."""
    return city_detail_rows(clean_city, clean_sites, country_dim).drop("dt")


def global_detail_rows(clean_global: DataFrame, next_id: int = 0) -> DataFrame:
    """Global readings numbered from ``next_id`` in date order, keeping dt."""
    numbered = dense_index(clean_global, ["dt"], "global_detail_id", start=next_id)
    return numbered.select(*GLOBAL_COLUMNS, "global_detail_id", "dt")


def build_global_detail(clean_global: DataFrame, next_id: int = 0) -> DataFrame:
    """Global detail: the eight measures and global_detail_id."""
    return global_detail_rows(clean_global, next_id).drop("dt")


def align_readings(country_rows: DataFrame, global_rows: DataFrame, city_rows: DataFrame,
                   country_cols: list[str] = (), global_cols: list[str] = (),
                   city_cols: list[str] = ()) -> DataFrame:
    """Detail rows of the three levels aligned by month and country: dt,
    country_id, the three detail ids and the extra columns asked for.

    First every country reading pairs with the global reading of its month
    (global months with no country reading stand alone); then every row with a
    country pairs with each city reading of the same month and country.  City
    readings left without a partner stand alone with country and global NULL.

    The city readings, by far the largest input, are streamed once through a
    left outer join against the aligned country rows (a broadcast when those
    are small, otherwise a sort-merge join whose skewed partitions adaptive
    execution can split).  Aligned rows that no city shares are found with an
    anti join against the distinct (month, country) keys of the cities, which
    are aggregated map-side first.
    """
    country = country_rows.select("dt", "country_id", "country_detail_id", *country_cols)
    world = global_rows.select("dt", "global_detail_id", *global_cols)
    city = city_rows.select("dt", "country_id", "city_detail_id", *city_cols)

    # Country rows with the global reading of their month, if any ...
    with_global = country.join(world, on="dt", how="left")
    # ... and global months that no country reading shares.
    global_alone = world.join(country.select("dt").distinct(), on="dt", how="left_anti")
    aligned = with_global.unionByName(global_alone, allowMissingColumns=True)

    keys = ["dt", "country_id"]
    # Every city reading once, with its aligned partners or alone; NULL
    # country ids never match, so such readings stand alone.
    city_side = city.join(aligned.where(F.col("country_id").isNotNull()), on=keys, how="left")
    city_keys = city.select(*keys).where(F.col("country_id").isNotNull()).distinct()
    aligned_alone = aligned.join(city_keys, on=keys, how="left_anti")
    return city_side.unionByName(aligned_alone, allowMissingColumns=True)


def build_temperature_fact(country_rows: DataFrame, global_rows: DataFrame,
                           city_rows: DataFrame) -> DataFrame:
    """Fact: dt, country_detail_id, global_detail_id, city_detail_id."""
    return align_readings(country_rows, global_rows, city_rows).select(
        "dt", "country_detail_id", "global_detail_id", "city_detail_id")


def flatten_star(country_rows: DataFrame, global_rows: DataFrame, city_rows: DataFrame,
                 country_dim: DataFrame, city_dim: DataFrame) -> DataFrame:
    """The fact with the names, positions and temperatures behind its ids.

    The temperatures travel with the detail rows while the fact is aligned, so
    the finished fact is not joined back to the detail tables.  A country with
    several display names shows the first in binary order.
    """
    facts = align_readings(
        country_rows.withColumnRenamed("avg_temp", "country_temp"), global_rows,
        city_rows.withColumnRenamed("avg_temp", "city_temp"),
        ["country_temp"], ["land_avg", "land_ocean_avg"], ["city_id", "city_temp"])
    names = country_dim.groupBy("country_id", "country").agg(F.min("display_name").alias("display_name"))
    return (facts.join(names, on="country_id", how="left").join(city_dim, on="city_id", how="left")
            .select("dt", "country_detail_id", "global_detail_id", "city_detail_id", "country",
                    "display_name", "country_temp", "city_id", "city", "latitude", "longitude",
                    "city_temp", "land_avg", "land_ocean_avg"))
