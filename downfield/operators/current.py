"""Current versions of revised records, and the backup feed in canonical form.

Feeds deliver the same record more than once: exact copies, and revisions
that supersede earlier values. The current version of a key is its latest
revision. We pick it with a ``groupBy`` over ``max(struct(revision_time, ...))``
rather than a ``row_number`` window: the aggregate runs a partial (map-side)
pass first, so a key delivered millions of times collapses before the shuffle
instead of landing in one sorted window partition. Copies share key and
revision time and are identical, so the pick is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions.columns import flag_is_one, nan_to_null, nulls_for_nans


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``columns`` restricts the carried payload (default: all columns), which
    keeps the shuffled rows narrow.
    """
    keys, order = list(keys), list(order)
    wanted = list(columns) if columns is not None else [c for c in df.columns]
    payload = [c for c in wanted if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload]).alias("_v")
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    unpacked = {k: F.col(k) for k in keys}
    unpacked.update({c: F.col(f"_v.{c}").alias(c) for c in order + payload})
    ordered = list(dict.fromkeys(wanted + keys + order))
    return picked.select(*[unpacked[c] for c in ordered])


def current_plays(plays: DataFrame, columns: Sequence[str] | None = None,
                  nan_as_null: bool = True) -> DataFrame:
    """Current plays: per ``play_uid`` the row with the latest ``ingested_at``.

    With ``nan_as_null`` every double column has NaN replaced by NULL (the feed
    sends NaN for missing EPA). ``columns`` limits the payload; ``play_uid`` and
    ``ingested_at`` are always kept.
    """
    wanted = list(columns) if columns is not None else list(plays.columns)
    for required in ("ingested_at", "play_uid"):
        if required not in wanted:
            wanted = [required] + wanted
    current = latest_by_key(plays, ["play_uid"], ["ingested_at"], wanted)
    return nulls_for_nans(current) if nan_as_null else current


def current_games(games: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current schedule: per ``game_id`` the revision with the latest ``updated_at``."""
    wanted = list(columns) if columns is not None else list(games.columns)
    for required in ("updated_at", "game_id"):
        if required not in wanted:
            wanted = [required] + wanted
    return latest_by_key(games, ["game_id"], ["updated_at"], wanted)


# Canonical play columns and the older names a feed may deliver instead.
BACKUP_RENAMES = {
    "season_year": "season",
    "game_week": "week",
    "pos_team": "posteam",
    "def_team": "defteam",
    "yardline": "yardline_100",
    "pass_attempt": "pass",
    "rush_attempt": "rush",
}
# Columns filled with a default when a feed has neither the name nor an alias.
MISSING_DEFAULTS = {"epa": 0.0, "down": None, "ydstogo": None}


def conform_columns(plays: DataFrame) -> DataFrame:
    """Canonical column names, schema-driven.

    An older name is used only when its canonical column is absent; ``epa``
    defaults to 0.0 and ``down``/``ydstogo`` to NULL when a feed lacks them.
    """
    present = set(plays.columns)
    out = []
    for c in plays.columns:
        target = BACKUP_RENAMES.get(c)
        out.append(F.col(c).alias(target) if target and target not in present else F.col(c))
    conformed = plays.select(out)
    for c, default in MISSING_DEFAULTS.items():
        if c not in conformed.columns:
            conformed = conformed.withColumn(c, F.lit(default).cast("double"))
    return conformed


def rename_backup(backup: DataFrame) -> DataFrame:
    """Backup rows under canonical names, values unchanged (pass/rush stay 0/1 doubles)."""
    return conform_columns(backup)


def conform_backup_plays(backup: DataFrame) -> DataFrame:
    """Backup feed in the canonical play layout, one row per delivered row.

    Renames the older columns; ``pass``/``rush`` become booleans (``= 1``, NULL
    is false); double measures keep their values with NaN as NULL; every other
    column passes through.
    """
    renamed = rename_backup(backup)
    out = []
    for c in renamed.columns:
        if c in ("pass", "rush"):
            out.append(flag_is_one(c).alias(c))
        elif dict(renamed.dtypes)[c] == "double":
            out.append(nan_to_null(c).alias(c))
        else:
            out.append(F.col(c))
    return renamed.select(out)
