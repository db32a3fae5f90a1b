"""DuckDB statements of the reports, used by the tests as an independent check.

Each statement reads views named after the input tables (rental_posts, region_sites,
state_codes) and starts from the DuckDB form of the cleaning rule.
"""

from __future__ import annotations

from rentlens.jobs.analytics import ANALYTICS_SQL
from rentlens.jobs.quality import QUALITY_SQL
from rentlens.operators.cleaning import CLEAN_LISTINGS_SQL
from rentlens.plans.reports import REPORT_SQL, REPORTS


def with_listings(sql: str) -> str:
    """Prefix `sql` with the cleaned listings as a common table expression."""
    return f"WITH listings AS ({CLEAN_LISTINGS_SQL}) {sql}"


# DuckDB SQL of each of the twelve reports over the raw rental_posts view.
REPORT_ORACLES = {name: with_listings(sql) for name, sql in REPORT_SQL.items()}


def _long_sql(name: str, sql: str) -> str:
    spec = next(s for s in REPORTS if s.name == name)
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, CAST({spec.key} AS VARCHAR) AS category, '{c}' AS series, "
        f"CAST({c} AS DOUBLE) AS value FROM ({sql})"
        for c in spec.value_columns
    )


# DuckDB SQL of the twelve reports stacked in long form, over rental_posts.
REPORTS_LONG_ORACLE = with_listings("\nUNION ALL\n".join(_long_sql(n, s) for n, s in REPORT_SQL.items()))

# DuckDB SQL of the further exact queries over cleaned listings.
ANALYTICS_ORACLES = {name: with_listings(sql) for name, sql in ANALYTICS_SQL.items()}

# DuckDB SQL of the raw-data quality queries (they read rental_posts directly).
QUALITY_ORACLES = dict(QUALITY_SQL)

# The latest sighting of every listing, as DuckDB SQL over rental_posts.
LATEST_SIGHTINGS_SQL = """SELECT * FROM rental_posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1"""

# The twelve reports in long form over each listing's latest sighting.
LATEST_REPORTS_LONG_ORACLE = (
    f"WITH latest_posts AS ({LATEST_SIGHTINGS_SQL}), "
    + REPORTS_LONG_ORACLE[len("WITH "):].replace("FROM rental_posts", "FROM latest_posts")
)


def with_latest_listings(sql: str) -> str:
    """Prefix `sql` with the cleaned latest sighting of every listing as a common table expression."""
    return f"WITH latest_posts AS ({LATEST_SIGHTINGS_SQL}), " + with_listings(sql)[len("WITH "):].replace("FROM rental_posts", "FROM latest_posts")
