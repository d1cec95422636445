"""Moving and deleting the keys of products and invoices, with the invoice lines that name them.

Each change sees the tables as earlier ones left them: whether an id can move depends on who holds
the new one at that moment, and ids move on in chains. Changes are decided in parallel rounds.
What an id is at a change is certain once no undecided change before it could fill a free id or
vacate a held one. Every round settles all changes whose two ids are certain, at least the earliest one
left, and passes on what the successful ones did. So the number of rounds follows the longest chain of
changes that wait for each other, not the size of the feed.

Lines are counted per id, never listed: all lines of an id move together. Where each id ended up is
found by doubling steps along the successful moves, and the tables are rewritten once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.maintenance import DELETED, HAS_LINES, NOT_FOUND, UNKNOWN_OP, distinct_changes
from ledgerflow.session import checkpoint_root

REKEYED = "REKEYED"
MISSING_KEY = "MISSING_KEY"
DUPLICATE_KEY = "DUPLICATE_KEY"

# Table and key column of each entity whose keys can change.
ENTITIES = {"product": "product_id", "invoice": "invoice_id"}

# Rounds after which what is known about the ids is written as one table again.
_COMPACT = 8


def _changes(feed: DataFrame) -> DataFrame:
    """One row per change: seq, entity, op, the id it names and the id it gives."""
    old, new = (F.coalesce(*[F.when(F.col("entity") == e, F.col(prefix + k)) for e, k in ENTITIES.items()]) for prefix in ("", "new_"))
    known = F.col("entity").isin(*ENTITIES) & F.col("op").isin("rekey", "delete")
    return distinct_changes(feed).select(
        "seq", "entity", "op", old.alias("old_id"), F.when(F.col("op") == "rekey", new).alias("new_id"),
        F.when(known, F.lit(None)).otherwise(F.lit(UNKNOWN_OP)).alias("outcome"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("old_held", "boolean"), ("old_lines", "bigint"), ("new_held", "boolean"), ("new_lines", "bigint")]],
    ).withColumn("outcome", F.coalesce("outcome", F.when(F.col("old_id").isNull(), F.lit(NOT_FOUND))))


def _first_states(changes: DataFrame, tables: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Every id that a change names: whether a row holds it, and how many lines name it."""
    named = changes.select("entity", F.explode(F.array("old_id", "new_id")).alias("id")).where("id is not null").distinct()
    parts = [named.select("entity", "id", F.lit(0).alias("held"), F.lit(0).cast("bigint").alias("lines"))]
    for entity, key in ENTITIES.items():
        of_entity = named.where(F.col("entity") == entity).select(F.col("id").alias(key))
        for table, held in ((tables[entity], 1), (lines, 0)):
            # The few named ids cut the table down before anything is grouped by id.
            rows = table.select(key).join(of_entity, key, "left_semi")
            parts.append(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).select(F.lit(entity).alias("entity"), F.col(key).alias("id"), F.lit(held), F.col("n") * (1 - held)))
    states = parts[0]
    for part in parts[1:]:
        states = states.union(part)
    return states.groupBy("entity", "id").agg((F.max("held") == 1).alias("held"), F.sum("lines").alias("lines")).withColumn("version", F.lit(0))


def _latest() -> list[Column]:
    state = F.max(F.when(F.col("version").isNotNull(), F.struct("version", "held", "lines")))
    return [state["version"].alias("version"), state["held"].alias("held"), state["lines"].alias("lines")]


def _certain(seq: Column) -> Column:
    """Whether an id is held just before a change; null while earlier changes could alter it."""
    return F.when(F.col("held") & (F.coalesce("vacated", seq) >= seq), F.lit(True)).when(~F.col("held") & (F.coalesce("filled", seq) >= seq), F.lit(False))


def _decide(changes: DataFrame, states: DataFrame) -> DataFrame:
    """One round: learn what is certain about both ids of each open change, and settle what follows."""
    moves = changes.where("(op = 'delete' or new_id <> old_id) and not coalesce(new_held, false)")
    none = F.lit(None).cast("bigint")
    possible = states.select("entity", "id", "version", "held", "lines", none.alias("vacated"), none.alias("filled"))
    for role, (vacated, filled) in {"old_id": (F.col("seq"), none), "new_id": (none, F.col("seq"))}.items():
        blank = [F.lit(None).cast(t) for t in ("int", "boolean", "bigint")]
        possible = possible.union(moves.where(F.col(role).isNotNull()).select("entity", role, *blank, vacated, filled))
    known = possible.groupBy("entity", "id").agg(*_latest(), F.min("vacated").alias("vacated"), F.min("filled").alias("filled"))

    for role in ("old", "new"):
        side = known.select("entity", F.col("id").alias(f"{role}_id"), "held", "lines", "vacated", "filled")
        changes = changes.join(side, ["entity", f"{role}_id"], "left").withColumns({
            f"{role}_held": F.coalesce(f"{role}_held", _certain(F.col("seq"))),
            f"{role}_lines": F.coalesce(f"{role}_lines", F.when(_certain(F.col("seq")).isNotNull(), F.col("lines"))),
        }).drop("held", "lines", "vacated", "filled")
    outcome = (
        F.when(~F.col("old_held"), F.lit(NOT_FOUND))
        .when(F.col("old_held") & (F.col("op") == "delete"), F.when(F.col("old_lines") > 0, F.lit(HAS_LINES)).otherwise(F.lit(DELETED)))
        .when(F.col("old_held") & F.col("new_id").isNull(), F.lit(MISSING_KEY))
        .when(F.col("old_held") & (F.col("new_id") == F.col("old_id")), F.lit(REKEYED))
        .when(F.col("old_held") & F.col("new_held"), F.lit(DUPLICATE_KEY))
        .when(F.col("old_held") & ~F.col("new_held"), F.lit(REKEYED))
    )
    return changes.withColumn("outcome", outcome).select("seq", "entity", "op", "old_id", "new_id", "outcome", "old_held", "old_lines", "new_held", "new_lines")


def _successes(decided: DataFrame) -> DataFrame:
    return decided.where("outcome = 'DELETED' or outcome = 'REKEYED' and new_id <> old_id")


def decide_key_changes(feed: DataFrame, tables: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Every change with its ``outcome``, its ids and the lines that named the old id before it."""
    checkpoint_root(feed.sparkSession)
    changes = _changes(feed).checkpoint()
    states = _first_states(changes, tables, lines).checkpoint()
    decided, left, version = changes.where("outcome is not null"), changes.where("outcome is null"), 0
    while not left.isEmpty():
        version += 1
        round_ = _decide(left, states).checkpoint()
        decided, left = decided.union(round_.where("outcome is not null")), round_.where("outcome is null")
        done = _successes(round_)
        free = done.select("entity", "old_id", F.lit(False), F.lit(0).cast("bigint"), F.lit(version))
        held = done.where("new_id is not null").select("entity", "new_id", F.lit(True), F.col("old_lines") + F.col("new_lines"), F.lit(version))
        states = states.select("entity", "id", "held", "lines", "version").union(free).union(held)
        if version % _COMPACT == 0:
            states = states.groupBy("entity", "id").agg(*_latest()).checkpoint()
            decided = decided.checkpoint()
    return decided


def final_ids(decided: DataFrame) -> DataFrame:
    """(entity, ``old_id``, ``last_id``): where the row and lines that began under an id ended; null if deleted."""
    moves = _successes(decided).select("entity", "seq", "old_id", "new_id")
    # What arrives at an id leaves it with the next successful change that names it as the old one.
    visits = moves.select("entity", F.col("old_id").alias("id"), "seq", F.col("seq").alias("leaves"), F.lit(None).cast("bigint").alias("arrives"))
    visits = visits.union(moves.where("new_id is not null").select("entity", "new_id", "seq", F.lit(None), F.col("seq")))
    onward = visits.withColumn("next", F.lead("leaves").over(Window.partitionBy("entity", "id").orderBy("seq"))).where("arrives is not null")
    steps = moves.join(onward.select(F.col("arrives").alias("seq"), "next"), "seq", "left").checkpoint()
    while not steps.where("next is not null").isEmpty():
        ahead = steps.select(F.col("seq").alias("next"), F.col("new_id").alias("later_id"), F.col("next").alias("later"))
        steps = steps.join(ahead, "next", "left").select(
            "entity", "seq", "old_id", F.when(F.col("next").isNull(), F.col("new_id")).otherwise(F.col("later_id")).alias("new_id"), F.col("later").alias("next")
        ).checkpoint()
    return steps.groupBy("entity", "old_id").agg(F.min_by("new_id", "seq").alias("last_id"))


def apply_key_changes(products: DataFrame, invoices: DataFrame, invoice_lines: DataFrame, feed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Replay key changes in seq order: (products, invoices and invoice_lines, outcomes).

    Outcomes have seq, entity, op, outcome and ``lines_moved``. A row moves only onto a free id, and a row
    that lines name cannot be deleted. Lines that name a missing id belong to the row that takes it.
    Refused changes change nothing.
    """
    tables = {"product": products, "invoice": invoices}
    decided = decide_key_changes(feed, tables, invoice_lines).checkpoint()
    moved = final_ids(decided).checkpoint()

    def follow(table: DataFrame, entity: str) -> DataFrame:
        key = ENTITIES[entity]
        last = moved.where(F.col("entity") == entity).select(F.col("old_id").alias(key), "last_id", F.lit(True).alias("moved"))
        joined = table.join(last, key, "left").where("moved is null or last_id is not null")
        return joined.withColumn(key, F.coalesce("last_id", key)).select(*table.columns)

    lines_moved = F.when((F.col("outcome") == REKEYED) & (F.col("new_id") != F.col("old_id")), F.col("old_lines")).otherwise(F.lit(0))
    outcomes = decided.select("seq", "entity", "op", "outcome", lines_moved.cast("bigint").alias("lines_moved"))
    return {"products": follow(products, "product"), "invoices": follow(invoices, "invoice"), "invoice_lines": follow(follow(invoice_lines, "product"), "invoice")}, outcomes
