"""Repair logged conversations to an optional system turn followed by alternating user and assistant turns.

Rows are reduced to digests and numbered in log order. The agenda-based parser in `derivation` then merges bounded runs
of rows level by level until it reaches each conversation's goal item, and backtracks through the premises to the rows.
No task has to hold a whole conversation, and texts are shuffled only once, to join them back to their edits.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import batched, groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    arrays_zip,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    inline,
    lag,
    lead,
    length,
    lit,
    posexplode,
    right,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from deedhouse.llm.derivation import (
    EditCosts,
    Item,
    find_min_cost_derivations,
    build_row_axioms,
)
from deedhouse.llm.frames import broadcast_if_few, materialize_large
from deedhouse.operators.grouping import join_groups
from deedhouse.operators.numbering import with_position

FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# The grammar classifies a row by its role initial ("?" if unknown), its fault, and whether it is first and/or last.
_ROLE_INITIALS = ("?", "s", "u", "a")
_ROW_KINDS = list(
    product(_ROLE_INITIALS, (None, *FAULTS), (False, True), (False, True))
)
_DERIVATION_TYPE = pa.struct(
    [("items", pa.string()), ("premises", pa.list_(pa.list_(pa.int8())))]
)
_DIGESTS_PER_BATCH = 1000


@dataclass(frozen=True)
class RepairResult:
    """`rows` holds each input row's position, fault and edits; `texts` holds texts keyed by conversation and digest."""

    rows: DataFrame
    texts: DataFrame

    def edits(self) -> DataFrame:
        """Return one row per edit, with its one-letter `edit` code, `cost`, `role` and `text`.

        `position` and `step` define the edit order. `turn` and `fault` come from the input row and are null for
        insertions. `text` is null for deletions.
        """
        steps = self.rows.select("*", posexplode("edits").alias("step", "made"))
        edit = col("made.edit")
        steps = steps.select(
            "conv_id",
            "position",
            "step",
            edit,
            "made.cost",
            *[when(edit != "I", col(name)).alias(name) for name in ("turn", "fault")],
            coalesce("made.new_role", "role").alias("role"),
            "digest",
        )
        has_text = col("edit").isin("K", "R")
        join_keys = ["conv_id", "digest"]
        retained = steps.filter(has_text).join(
            self.texts.dropDuplicates(join_keys), join_keys
        )
        inserts_and_deletes = steps.filter(~has_text).withColumn(
            "text", when(col("edit") == "I", "")
        )
        return retained.unionByName(inserts_and_deletes).drop("digest")

    def turns(self) -> DataFrame:
        """Return the turns of the repaired conversations: all `edits` except deletions."""
        return self.edits().filter(col("edit") != "D")

    def findings(self) -> DataFrame:
        """Aggregate missing turn numbers (`gaps`), faults, `illegal` role transitions and `cost` per conversation.

        `gaps` is null on 64-bit overflow.
        """
        turn_span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1
        return self.rows.groupBy("conv_id").agg(
            (coalesce(turn_span, lit(0)) - count_distinct("turn"))
            .try_cast("bigint")
            .alias("gaps"),
            *[count_if(col("fault") == fault).alias(fault) for fault in FAULTS],
            count_if("is_illegal").alias("illegal"),
            F.sum(
                aggregate(
                    "edits.cost", lit(0).cast("bigint"), lambda acc, cost: acc + cost
                )
            ).alias("cost"),
        )

    def report(self, conv_ids: DataFrame | None = None) -> DataFrame:
        """Return `findings` with the concatenated edit codes (`audit`) and a SHA-256 of the repaired `role:text` lines.

        SHA-256 cannot be partially aggregated, so this step alone streams each conversation through a single task,
        buffering one byte per edit. If `conv_ids` is given, ids with no rows are added with zeros and an empty audit.
        """
        line = concat("role", lit(":"), "text").cast("binary").alias("line")
        sorted_edits = (
            self.edits()
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "position", "step")
        )
        schema = f"conv_id {dict(self.rows.dtypes)['conv_id']}, audit string, repaired_sha256 string"
        digests = materialize_large(
            sorted_edits.select("conv_id", "edit", line).mapInArrow(
                _digest_conversations, schema
            )
        )
        report = self.findings().join(digests, "conv_id")
        if conv_ids is None:
            return report
        missing_ids = (
            conv_ids.select("conv_id")
            .dropna()
            .distinct()
            .join(digests, "conv_id", "left_anti")
        )
        defaults = dict.fromkeys(report.columns[1:], 0) | {
            "audit": "",
            "repaired_sha256": sha256().hexdigest(),
        }
        return report.unionByName(
            missing_ids.withColumns(
                {name: lit(value) for name, value in defaults.items()}
            )
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), run_length: int = 1024
) -> RepairResult:
    """Find the minimum-cost repair of each conversation in a log with columns `conv_id`, `turn`, `role` and `text`.

    A row's fault is the first match among `blank`, `duplicate` (its role and text occur earlier in the conversation)
    and `truncated` (no sentence-ending punctuation). Blank and duplicate rows must be deleted. Others may be kept,
    deleted or relabelled with the expected role, and empty turns may be inserted. Roles are compared by first letter.
    Cost ties go to the repair whose audit sorts first. `run_length` limits the work per parser agenda and never affects
    the result.

    Rows are ordered by `turn` (nulls first), then role and text; repeated rows count as duplicates. A null role or text
    is treated as empty, rows with a null `conv_id` are dropped, and other columns are ignored. Text size is limited
    only by a task's memory. Empty input yields empty tables.
    """
    if run_length < 2:
        raise ValueError("a run must have room for two rows")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    rows = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id", "turn", role, text
    )
    rows = rows.withColumn(
        "digest", unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    )
    classified = materialize_large(
        _check_role_transitions(
            _flag_duplicates(_add_positions_and_faults(rows)), run_length
        )
    )

    axioms_by_kind = [build_row_axioms(*kind, costs) for kind in _ROW_KINDS]
    items = _typed_literal(
        [json.dumps([item for item, _ in axioms]) for axioms in axioms_by_kind],
        "array<string>",
    )
    edits = _typed_literal(
        [
            [[edit._asdict() for edit in row_edits] for _, row_edits in axioms]
            for axioms in axioms_by_kind
        ],
        "array<array<array<struct<edit: string, new_role: string, cost: bigint>>>>",
    )
    choices = _choose_items(
        classified.select("conv_id", "position", items[col("kind")].alias("items")),
        run_length,
    )
    edited = classified.join(choices, ["conv_id", "position"]).withColumn(
        "edits", edits[col("kind")][col("choice")]
    )
    return RepairResult(
        materialize_large(edited.drop("kind", "choice")),
        rows.select("conv_id", "digest", "text"),
    )


def _add_positions_and_faults(rows: DataFrame) -> DataFrame:
    """Add a consecutive `position` in log order and a `fault` for blank or truncated text, then drop the text."""
    text_hash = xxhash64("text")
    key_hash = xxhash64("conv_id", "turn", "role").alias("slot")
    tied_keys = (
        rows.groupBy(key_hash)
        .agg((F.min(text_hash) != F.max(text_hash)).alias("is_tied"))
        .filter("is_tied")
    )
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    projected = (
        rows.select("*", key_hash)
        .join(broadcast_if_few(materialize_large(tied_keys)), "slot", "left")
        .select(
            "conv_id",
            "turn",
            "role",
            "digest",
            when(last_char == "", "blank")
            .when(~last_char.isin(*SENTENCE_ENDS), "truncated")
            .alias("fault"),
            # Sort on text only where it breaks a tie. The source partition id salts identical rows to avoid skew.
            when(col("is_tied"), col("text")).alias("tied_text"),
            spark_partition_id().alias("source_task"),
        )
    )
    sort_keys = ["conv_id", "turn", "role", "tied_text", "source_task"]
    return with_position(materialize_large(projected), "position", sort_keys).drop(
        "tied_text", "source_task"
    )


def _flag_duplicates(rows: DataFrame) -> DataFrame:
    dedup_keys = ["conv_id", "digest"]
    occurrences = rows.groupBy(*dedup_keys).agg(
        F.min("position").alias("first_use"), count("*").alias("n_uses")
    )
    is_duplicate = (col("position") > col("first_use")) & ~col("fault").eqNullSafe(
        "blank"
    )
    joined = join_groups(rows, occurrences.filter("n_uses > 1"), dedup_keys, "left")
    return joined.withColumn(
        "fault", when(is_duplicate, "duplicate").otherwise(col("fault"))
    ).select(*rows.columns)


def _check_role_transitions(rows: DataFrame, run_length: int) -> DataFrame:
    """Add each row's index in `_ROW_KINDS` as `kind`, and flag invalid role transitions as `is_illegal`.

    Boundary rows are replicated to the adjacent run so that lag and lead work across runs.
    """
    run_ids = array_distinct(
        array(
            *[_run_index(col("position") + offset, run_length) for offset in (-1, 0, 1)]
        )
    )
    run_window = Window.partitionBy("conv_id", "run").orderBy("position")
    role_initial = rpad("role", 1, "?")
    with_neighbours = rows.withColumn("run", explode(run_ids)).withColumns(
        {
            "before": lag(role_initial).over(run_window),
            "after": lead(role_initial).over(run_window),
        }
    )
    role_idx = array_position(lit(list(_ROLE_INITIALS[1:])), role_initial)
    fault_idx = coalesce(array_position(lit(list(FAULTS)), col("fault")), lit(0))
    is_first, is_last = (col(name).isNull().cast("int") for name in ("before", "after"))
    return with_neighbours.filter(
        col("run") == _run_index(col("position"), run_length)
    ).select(
        *rows.columns,
        (((role_idx * (len(FAULTS) + 1) + fault_idx) * 2 + is_first) * 2 + is_last)
        .cast("int")
        .alias("kind"),
        (~concat("before", role_initial).isin(*VALID_ROLE_TRANSITIONS)).alias(
            "is_illegal"
        ),
    )


def _choose_items(spans: DataFrame, run_length: int) -> DataFrame:
    """For each span (`conv_id`, `position`, `items`), return `choice`: the index of the item used to derive the goal."""
    grouped = spans.groupBy(
        "conv_id", _run_index(col("position"), run_length).alias("run")
    ).agg(sort_array(collect_list(struct("position", "items"))).alias("members"))
    derive_udf = arrow_udf(_derive_runs, "items string, premises array<array<tinyint>>")
    runs = grouped.select(
        "conv_id", "run", "members.position", derive_udf("members.items")
    )
    runs = materialize_large(runs.toDF("conv_id", "position", "members", "derived"))
    is_goal = size("derived.premises") == 1
    resolved = runs.filter(is_goal).withColumn("choice", lit(0))
    if not (unresolved := runs.filter(~is_goal)).isEmpty():
        parent_choices = _choose_items(
            unresolved.select("conv_id", "position", "derived.items"), run_length
        )
        resolved = resolved.unionByName(
            unresolved.join(parent_choices, ["conv_id", "position"])
        )
    choices = col("derived.premises")[col("choice")].cast("array<int>")
    return resolved.select(
        "conv_id", inline(arrays_zip("members", choices)).alias("position", "choice")
    )


def _derive_runs(runs: pa.Array) -> pa.Array:
    """Find each run's minimum-cost derivations, cached per batch as most conversations share role and fault patterns."""

    @cache
    def parse_items(items_json: str) -> list[Item]:
        return [Item(*item) for item in json.loads(items_json)]

    @cache
    def derive_run(*spans: str) -> dict:
        items, premises = zip(*find_min_cost_derivations(list(map(parse_items, spans))))
        return {"items": json.dumps(items), "premises": list(map(list, premises))}

    return pa.array([derive_run(*run) for run in runs.to_pylist()], _DERIVATION_TYPE)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    id_types = set()

    def iter_edits() -> Iterator[tuple]:
        for batch in batches:
            id_types.add(batch["conv_id"].type)
            yield from zip(*batch.to_pydict().values())

    def iter_digests() -> Iterator[tuple]:
        for conv_id, conv_edits in groupby(iter_edits(), itemgetter(0)):
            audit = bytearray()
            digest = sha256()
            separator = b""
            for _, edit, line in conv_edits:
                audit += edit.encode()
                if line is not None:
                    digest.update(separator + line)
                    separator = b"\n"
            yield conv_id, audit.decode(), digest.hexdigest()

    for digest_batch in batched(iter_digests(), _DIGESTS_PER_BATCH):
        conv_ids, *string_columns = zip(*digest_batch)
        yield pa.record_batch(
            [pa.array(conv_ids, *id_types), *string_columns],
            ["conv_id", "audit", "repaired_sha256"],
        )


def _run_index(position: Column, run_length: int) -> Column:
    return call_function("div", position, lit(run_length))


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
