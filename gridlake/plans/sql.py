"""SQL for the silver tables (cleaned feeds) and the gold table built on them.

Silver columns follow from the declared feed schemas by one naming rule, so a
new feed column appears without a second list to keep.  Statements are
templates over ``{silver}``, ``{gold}`` (database names) and the raw views.
"""

from __future__ import annotations

import re

from gridlake.sources import datasets as dsets

# Written as delivered: its codes are joined under this name.
UNCHANGED = {"statusId"}


def snake_case(name: str) -> str:
    return name if name in UNCHANGED else re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()


def _silver(dataset: dsets.Dataset, drop: set[str] = frozenset(), **computed: str) -> str:
    columns = [f"{computed.get(c, f'`{c}`')} AS `{snake_case(c)}`" for c in dataset.schema.fieldNames() if c not in drop]
    return f"SELECT {', '.join(columns)}, current_timestamp() AS ingestion_date FROM {{{dataset.raw_table}}}"


def _table(name: str, query: str) -> list[str]:
    return [f"DROP TABLE IF EXISTS {name}", f"CREATE TABLE {name} USING parquet AS {query}"]


SILVER_DRIVERS = _silver(dsets.DRIVERS, {"url"}, name="concat(name.forename, ' ', name.surname)") + (
    " WHERE file_date = (SELECT max(file_date) FROM {raw_drivers})")
SILVER_RESULTS = _silver(dsets.RESULTS)
# Wins are counted by driver before names are looked up: far fewer rows to join.
DRIVER_WINS = """
WITH wins AS (SELECT driver_id, count(*) AS won FROM {silver}.results WHERE position = 1 GROUP BY driver_id)
SELECT name, sum(won) AS number_of_wins FROM wins JOIN {silver}.drivers USING (driver_id) GROUP BY name
"""

SILVER_GOLD = [*_table("{silver}.drivers", SILVER_DRIVERS), *_table("{silver}.results", SILVER_RESULTS),
               *_table("{gold}.driver_wins", DRIVER_WINS)]
