"""DuckDB statements that state what a query returns, for checking results.

Each ``.sql`` file beside a job's module holds one statement over the landed
tables, registered as views under their own names, and is named after the
query whose result it gives.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("climstar.plans",)

# Other names under which the same results are registered: the names of the
# pipeline steps that produce them.
ALIASES = {
    "snapshot_refresh": "snapshot_city_sites",
    "signed_coordinates": "clean_city_sites",
    "clean_cities": "clean_city_sites",
    "surrogate_key_resume": "country_key_resume",
    "join_natural_key": "normalize_city_file",
    "normalize_city_readings": "normalize_city_file",
    "join_country_key": "build_country_detail",
    "dim_country_detail": "build_country_detail",
    "join_city_country": "build_city_detail",
    "dim_city_detail": "build_city_detail",
    "join_full_outer_composite": "build_temperature_fact",
    "fact_temperature": "build_temperature_fact",
    "join_left_lookup": "build_country_dimension",
    "dim_country": "build_country_dimension",
    "dim_city": "build_city_dimension",
    "dim_global_detail": "build_global_detail",
    "top_cities_series": "top_cities_yearly",
    "top_countries_series": "top_countries_yearly",
}


def oracle_queries() -> dict[str, str]:
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text()
    for alias, name in ALIASES.items():
        found[alias] = found[name]
    return dict(sorted(found.items()))
