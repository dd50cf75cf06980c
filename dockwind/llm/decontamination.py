"""Detect benchmark contamination in documents by winnowing, using only native Spark expressions.

For each run of consecutive words, the k-gram with the minimum hash is selected as a fingerprint.
Identical runs select the same fingerprint, so every shared run is found while looking up fewer than
a third of the k-grams. Each matching fingerprint is expanded to the benchmark windows containing
it, which are then verified word for word. Documents are read once, and only matches are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dockwind.llm.columns import ascii_lower, let, pack_row, unpack_row, word_count
from dockwind.workspace import (
    BROADCAST_THRESHOLD_BYTES,
    with_join_hint,
    scratch,
    written,
)

WINDOW_WORDS = 10
# Matches digits, letters and all non-ASCII characters. Delimiters are listed individually because
# Java uses a lookup table for single characters, which is several times faster than range checks.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# A winnowed k-gram is packed into one integer: hash in the high bits, position in these low bits.
_POSITION_MASK = 2**31 - 1
_JOIN_KEYS = ["doc_key", "text_hash"]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Annotate documents with `n_words`, `n_hit`, contaminated `spans` and matching `item_ids`.

    Matching is ASCII case-insensitive. A window is `window_words` consecutive words of a benchmark
    item, or the entire item if it is shorter. Every word in a matching window counts as a hit.
    Spans are maximal, zero-based word ranges from `start` (inclusive) to `end` (exclusive). The
    benchmark index is broadcast, falling back to a shuffle join if it exceeds `broadcast_bytes`.

    Null text is treated as empty in both inputs. Items with a null `item_id` produce hits but are
    omitted from `item_ids`, and duplicate items are listed once. Each row is evaluated on its own
    text, even if its ID is duplicated or null. The four output columns overwrite any existing
    columns with the same names.
    """
    overlaps = _find_overlaps(docs, benchmark, window_words, broadcast_bytes)
    payload_bytes = octet_length(to_json(struct("spans", "item_ids"))) * 4
    rows = _with_join_keys(docs).withColumn(
        "n_words", word_count(col("row.text"), WORD_PATTERN)
    )
    null_filled_cols = {
        "n_hit": coalesce("n_hit", lit(0)),
        "spans": coalesce("spans", array()),
        "item_ids": coalesce("item_ids", array()),
    }
    rows = rows.join(
        with_join_hint(overlaps, payload_bytes, broadcast_bytes), _JOIN_KEYS, "left"
    ).withColumns(null_filled_cols)
    return unpack_row(rows, "n_words", *null_filled_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag and return the rest unchanged."""
    contaminated_keys = _find_overlaps(
        docs, benchmark, window_words, broadcast_bytes
    ).select(*_JOIN_KEYS)
    return unpack_row(
        _with_join_keys(docs).join(
            with_join_hint(contaminated_keys, limit=broadcast_bytes),
            _JOIN_KEYS,
            "left_anti",
        )
    )


def winnow(words: Column, run_length: int) -> Column:
    """Select the minimum-hash k-gram from every `run_length` consecutive words.

    Ties go to the leftmost k-gram, and the result is deduplicated. `words` must be a column
    reference, because an expression would be re-evaluated in every lambda.
    """
    gram_size = (run_length + 1) // 2

    def window_first_elements(values: Column, length: int) -> Column:
        return F.slice(values, 1, greatest(size(values) - length + 1, lit(0)))

    def encode_gram(word: Column, index: Column) -> Column:
        gram_hash = xxhash64(word, *(words[index + k] for k in range(1, gram_size)))
        return gram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(index)

    def sliding_min(grams: Column) -> Column:
        def window_min(first: Column, index: Column) -> Column:
            return least(
                first, *(grams[index + k] for k in range(1, run_length - gram_size + 1))
            )

        return transform(
            window_first_elements(grams, run_length - gram_size + 1), window_min
        )

    grams = transform(window_first_elements(words, gram_size), encode_gram)
    return grams if run_length == gram_size else array_distinct(let(grams, sliding_min))


def _with_join_keys(docs: DataFrame) -> DataFrame:
    return pack_row(docs, doc_key=xxhash64("doc_id"), text_hash=xxhash64("text"))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return every benchmark window with `pick`, the k-gram winnowed from its first `run` words.

    Short items need shorter runs. These use powers of two, so a few run lengths cover all items.
    """
    run_lengths = [
        window_words,
        *(2**k for k in reversed(range((window_words - 1).bit_length()))),
    ]
    words = col("words")

    def for_longest_run(build_expr) -> Column:
        return coalesce(
            *(
                when(size(words) >= run_length, build_expr(run_length))
                for run_length in run_lengths
            )
        )

    starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
    return (
        benchmark.select("item_id", _tokenize(col("text")).alias("words"))
        .filter(size(words) > 0)
        .select("item_id", "words", explode(starts).alias("start"))
        .select("item_id", F.slice(words, col("start"), window_words).alias("words"))
        .select(
            "item_id",
            array_join(words, " ").alias("window"),
            size(words).alias("length"),
            for_longest_run(lit).alias("run"),
            for_longest_run(lambda run_length: winnow(words, run_length)[0]).alias(
                "pick"
            ),
        )
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return a materialized summary of the benchmark matches in each contaminated document."""
    fingerprint = col("pick").bitwiseAND(~_POSITION_MASK).alias("fingerprint")
    position = col("pick").bitwiseAND(_POSITION_MASK).cast("int")
    with scratch(docs.sparkSession) as materialize:
        windows = materialize(_build_benchmark_windows(benchmark, window_words))
        run_lengths = windows.agg(collect_set("run")).first()[0] or [window_words]
        window_shapes = collect_set(struct(position.alias("offset"), "length")).alias(
            "shapes"
        )
        fingerprint_index = materialize(windows.groupBy(fingerprint).agg(window_shapes))
        fingerprint_index = with_join_hint(
            fingerprint_index, 32 * size("shapes"), broadcast_bytes
        )

        # Keep only the surrounding words with each fingerprint. explode_outer stops Spark from
        # inferring a filter on `picks`, which would evaluate the expression twice.
        winnowed_grams = concat(
            *(winnow(col("words"), run_length) for run_length in sorted(run_lengths))
        )
        context_start = greatest(position - window_words + 1, lit(0))
        fingerprints = (
            _with_join_keys(docs)
            .select(*_JOIN_KEYS, _tokenize(col("row.text")).alias("words"))
            .withColumn("picks", winnowed_grams)
            .select(*_JOIN_KEYS, "words", explode_outer("picks").alias("pick"))
            .select(
                *_JOIN_KEYS,
                fingerprint,
                position.alias("position"),
                context_start.alias("first"),
                F.slice("words", context_start + 1, 2 * window_words - 1).alias(
                    "around"
                ),
            )
        )
        start_in_context = greatest(col("start") - col("first"), lit(0)) + 1
        matches = (
            fingerprints.join(fingerprint_index, "fingerprint")
            .select("*", inline("shapes"))
            .withColumn("start", col("position") - col("offset"))
            .filter("start >= 0")
            .withColumn(
                "window",
                array_join(F.slice("around", start_in_context, col("length")), " "),
            )
            .join(
                with_join_hint(windows, octet_length("window"), broadcast_bytes),
                ["window", "length"],
            )
        )
        return written(_aggregate_by_document(matches))


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    matched_positions = transform(
        "places",
        lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
    )
    next_positions = transform("hit", lambda position: position + 1)
    spans = zip_with(
        array_except("hit", next_positions),
        array_except(next_positions, "hit"),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return (
        matches.groupBy(*_JOIN_KEYS)
        .agg(
            collect_set(struct("start", "length")).alias("places"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("hit", sort_array(array_distinct(flatten(matched_positions))))
        .select(
            *_JOIN_KEYS,
            size("hit").cast("bigint").alias("n_hit"),
            spans.alias("spans"),
            "item_ids",
        )
    )
