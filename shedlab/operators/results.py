"""Lab results: stored results, sheet import, edit feed, status and checks.

A result is keyed by (item_id, kind, specimen_no, slot): kind 'M' is the main
test of a legacy specimen (slot 0), kind 'S' a list or panel test.  In item
meta the key is '_main_test_result_{i}_0' or '_sub_test_result_{i}_{k}'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedlab import config as C
from shedlab.functions.text import leading_int
from shedlab.operators.ordered import carry_last, dense_number, id_bucket, running_sum, time_bucket
from shedlab.schemas import RESULT_KEY

MAIN_KEY_PATTERN = r"^_main_test_result_(\d+)_0$"
SUB_KEY_PATTERN = r"^_sub_test_result_(\d+)_(\d+)$"


def read_stored_results(itemmeta: DataFrame) -> DataFrame:
    """Every stored result row, typed; repeated keys are all returned."""
    key = F.col("meta_key")
    rows = itemmeta.filter(key.startswith(C.MAIN_RESULT_PREFIX) | key.startswith(C.SUB_RESULT_PREFIX))
    is_main = key.rlike(MAIN_KEY_PATTERN)
    is_sub = key.rlike(SUB_KEY_PATTERN)
    typed = rows.filter(is_main | is_sub).select(
        "meta_id",
        F.col("order_item_id").alias("item_id"),
        F.when(is_main, "M").otherwise("S").alias("kind"),
        F.when(is_main, F.regexp_extract(key, MAIN_KEY_PATTERN, 1))
        .otherwise(F.regexp_extract(key, SUB_KEY_PATTERN, 1)).try_cast("int").alias("specimen_no"),
        F.when(is_main, F.lit("0")).otherwise(F.regexp_extract(key, SUB_KEY_PATTERN, 2)).try_cast("int").alias("slot"),
        F.coalesce(F.col("meta_value"), F.lit("")).alias("result"),
    )
    return typed.filter(F.col("specimen_no").isNotNull() & F.col("slot").isNotNull())


def current_results(itemmeta: DataFrame) -> DataFrame:
    """The value the shop reads per result key: the lowest meta_id."""
    return read_stored_results(itemmeta).groupBy(*RESULT_KEY).agg(
        F.min_by("result", "meta_id").alias("result"), F.min("meta_id").alias("meta_id")
    )


# ---------------------------------------------------------------- sheet import

def classify_result_rows(rows: DataFrame) -> DataFrame:
    """accepted / rejected / ignored per uploaded row, with the result key of
    accepted rows.  An ID splits at its first '-': the item is the prefix's
    leading digits (0 if none); a suffix 'M_i_k' or 'S_i_k' is accepted and
    storable when i and k are plain integers."""
    uid = F.col("unique_id")
    dash = F.instr(uid, "-")
    prefix = F.substring(uid, F.lit(1), dash - 1)
    suffix = F.substring(uid, dash + 1, F.lit(1 << 30))
    accepted = suffix.startswith("M_") | suffix.startswith("S_")
    outcome = F.when(dash == 0, "ignored").when(accepted, "accepted").otherwise("rejected")
    rest = F.substring(suffix, F.lit(3), F.lit(1 << 30))
    pattern = r"^(\d+)_(\d+)$"
    spec = F.when(rest.rlike(pattern), F.regexp_extract(rest, pattern, 1)).try_cast("int")
    slot = F.when(rest.rlike(pattern), F.regexp_extract(rest, pattern, 2)).try_cast("int")
    out = rows.withColumn("outcome", outcome)
    is_acc = F.col("outcome") == "accepted"
    return out.select(
        "file_name", "line_no", "outcome",
        F.when(is_acc, leading_int(prefix)).alias("item_id"),
        F.when(is_acc, F.substring(suffix, 1, 1)).alias("kind"),
        F.when(is_acc, spec).alias("specimen_no"),
        F.when(is_acc, slot).alias("slot"),
        (is_acc & spec.isNotNull() & slot.isNotNull()).alias("storable"),
        "result",
    )


def latest_uploads(classified: DataFrame, skip_blank: bool = False) -> DataFrame:
    """Per result key, the storable accepted row last in (file_name, line_no)."""
    rows = classified.filter(F.col("storable"))
    if skip_blank:
        rows = rows.filter(F.col("result") != "")
    return rows.groupBy(*RESULT_KEY).agg(
        F.max_by("result", F.struct("file_name", "line_no")).alias("result")
    )


def import_results(stored: DataFrame, classified: DataFrame, skip_blank: bool = False) -> DataFrame:
    """Upsert uploads into the stored results (a blank upload writes '' unless
    ``skip_blank``).  ``stored`` is one row per key (``current_results``)."""
    return with_uploads(stored, latest_uploads(classified, skip_blank))


def with_uploads(stored: DataFrame, uploads: DataFrame) -> DataFrame:
    """The results of both, each one row per key; where both have one, the upload's."""
    up = uploads.select(*RESULT_KEY, F.col("result").alias("up_result"))
    cur = stored.select(*RESULT_KEY, F.col("result").alias("st_result"))
    joined = up.join(cur, RESULT_KEY, "full")
    return joined.select(
        *RESULT_KEY,
        F.when(F.col("up_result").isNotNull(), F.col("up_result")).otherwise(F.col("st_result")).alias("result"),
        F.when(F.col("up_result").isNotNull(), "upload").otherwise("stored").alias("source"),
    )


def import_summary(classified: DataFrame) -> DataFrame:
    """Row counts per outcome (rows, not distinct keys)."""
    return classified.agg(
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.count_if(F.col("outcome") == "ignored").alias("ignored"),
    )


def result_meta_key(kind, specimen_no, slot):
    return F.when(kind == "M", F.format_string(C.MAIN_RESULT_PREFIX + "%d_%d", specimen_no, slot)).otherwise(
        F.format_string(C.SUB_RESULT_PREFIX + "%d_%d", specimen_no, slot)
    )


def result_meta_updates(imported: DataFrame) -> DataFrame:
    """Uploaded results as item meta to set: (order_item_id, meta_key, meta_value)."""
    return imported.filter(F.col("source") == "upload").select(
        F.col("item_id").alias("order_item_id"),
        result_meta_key(F.col("kind"), F.col("specimen_no"), F.col("slot")).alias("meta_key"),
        F.col("result").alias("meta_value"),
    )


# ---------------------------------------------------------------- status

def test_status(tests: DataFrame, stored: DataFrame) -> DataFrame:
    """Each test with its stored result; Complete if non-empty, else Pending."""
    cur = stored.select(*RESULT_KEY, F.col("result").alias("stored"))
    joined = tests.join(cur, RESULT_KEY, "left")
    result = F.coalesce(F.col("stored"), F.lit(""))
    return joined.select(
        "order_id", "item_id", "specimen_no", "entry_pos", "kind", "slot", "test_type", "test",
        result.alias("result"),
        F.when(result != "", "Complete").otherwise("Pending").alias("state"),
    )


def check_result_vocabulary(status: DataFrame) -> DataFrame:
    """Non-empty results outside the allowed values (exact comparison)."""
    sex = F.col("test_type") == "implied"
    allowed = F.when(sex, F.col("result").isin(*C.SEX_RESULTS)).otherwise(F.col("result").isin(*C.GENOTYPE_RESULTS))
    return status.filter((F.col("result") != "") & ~allowed).select(
        "item_id", "specimen_no", "entry_pos", "kind", "slot", "test_type", "result"
    )


# ---------------------------------------------------------------- edit feed

def distinct_edits(edits: DataFrame) -> DataFrame:
    """Each edit once: redelivered rows repeat a seq with the same values."""
    return edits.dropDuplicates(["seq"])


def debounce_edits(edits: DataFrame, gap_ms: int = 300, bucket_seconds: int = 60) -> DataFrame:
    """Keep the last edit of each burst per result key.

    Edits of a key ordered by (ts, seq) stay in one burst while each follows
    the previous by at most ``gap_ms``.  The previous timestamp and the burst
    counter come from bucketed helpers, so a hot key is spread over tasks.
    """
    e = distinct_edits(edits)
    with_prev = carry_last(
        e.withColumn("_ts", F.col("ts")), RESULT_KEY, ["ts", "seq"], "_ts", time_bucket("ts", bucket_seconds),
        "prev_ts", inclusive=False,
    )
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("prev_ts").isNull()
            | ((F.unix_micros("ts") - F.unix_micros("prev_ts")) > F.lit(gap_ms * 1000)),
            1,
        ).otherwise(0),
    )
    numbered = running_sum(starts, RESULT_KEY, ["ts", "seq"], "_start", time_bucket("ts", bucket_seconds), "burst")
    return numbered.groupBy(*RESULT_KEY, "burst").agg(
        F.max_by(F.struct("seq", "ts", "result"), F.struct("ts", "seq")).alias("last"),
        F.count(F.lit(1)).alias("edits"),
    ).select(*RESULT_KEY, "last.seq", "last.ts", "last.result", "edits")


def edit_outcomes(edits: DataFrame, stored: DataFrame, seq_bucket_bits: int = 16) -> DataFrame:
    """Apply the edit feed in seq order per key, starting from the stored
    values; report written / unchanged / deleted / nothing_to_delete / invalid
    and the value each edit found (``before``) and left (``after``, '' =
    no value)."""
    e = distinct_edits(edits)
    valid_blank = (F.col("result") == "") & (F.col("item_id") > 0)
    # State an edit leaves behind: the written value, '' after a delete,
    # null (no change) for an invalid edit.
    e = e.withColumn(
        "_state", F.when(F.col("result") != "", F.col("result")).when(valid_blank, F.lit(""))
    )
    carried = carry_last(e, RESULT_KEY, ["seq"], "_state", id_bucket("seq", seq_bucket_bits), "_prev", inclusive=False)
    cur = stored.select(*RESULT_KEY, F.col("result").alias("_stored"))
    joined = carried.join(cur, RESULT_KEY, "left")
    before = F.coalesce(F.col("_prev"), F.col("_stored"), F.lit(""))
    outcome = (
        F.when((F.col("result") != "") & (before == F.col("result")), "unchanged")
        .when(F.col("result") != "", "written")
        .when(F.col("item_id") <= 0, "invalid")
        .when(before != "", "deleted")
        .otherwise("nothing_to_delete")
    )
    return joined.select(
        "seq", *RESULT_KEY, "result", outcome.alias("outcome"), before.alias("before"),
        F.coalesce(F.col("_state"), before).alias("after"), F.col("_stored").alias("stored"),
    )


def apply_result_edits(edits: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored results after the whole feed: one row per key holding a value,
    with the seq of the last edit that wrote it."""
    out = edit_outcomes(edits, stored)
    per_key = out.groupBy(*RESULT_KEY).agg(
        F.max_by("after", "seq").alias("final"),
        F.max(F.when(F.col("outcome") == "written", F.col("seq"))).alias("last_seq"),
    )
    cur = stored.select(*RESULT_KEY, F.col("result").alias("stored"))
    joined = per_key.join(cur, RESULT_KEY, "full")
    # An empty text is no value, whether it was stored or left by a delete.
    value = F.coalesce("final", "stored")
    return joined.filter(value != "").select(*RESULT_KEY, value.alias("result"), "last_seq")
