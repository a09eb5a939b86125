"""Remove boilerplate lines shared by many documents, such as menus, licences and cookie notices.

Only line hashes and positions are shuffled for counting. The full texts are shuffled once, to join with
the positions to drop.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.llm.expressions import (
    WHITESPACE,
    ascii_lower,
    digest,
    let,
    split_lines,
    pack_columns,
    unpack_columns,
)
from pointfold.operators.layout import (
    index_array,
    salted_join,
    with_columns_evaluated_once,
)
from pointfold.workspace import drop_materialized, materialize


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines`` and ``n_dropped``, preserving every row.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least
    ``min_length`` code points that appears in at least ``min_documents`` documents is dropped from all but
    the document with the largest ``key``, which keeps every occurrence.

    A null or empty text counts as one empty line and is returned as an empty string. A text whose lines are
    all dropped is also returned empty. Rows with the same key count as one document and are all returned;
    null is the smallest key. Other columns pass through unless they share a name with an output column.
    """
    if min_documents < 2:
        raise ValueError(f"min_documents must be at least 2, not {min_documents}")
    # Wrap the key in a struct for null-safe counts, sorts and joins. The version distinguishes texts sharing a key.
    rows = pack_columns(
        docs, doc=F.struct(F.col(key).alias("key")), version=F.xxhash64(text)
    )
    positions_to_drop = _find_repeated_line_positions(
        rows, text, min_documents, min_length
    )

    lines = split_lines(F.col("row")[text])
    positions = F.coalesce("positions", F.array().cast("array<int>"))
    retained_lines = let(
        lines,
        lambda arr: F.transform(
            F.array_except(index_array(F.size(arr)), positions), lambda i: arr[i]
        ),
    )
    output_columns = {
        text: F.array_join(retained_lines, "\n"),
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.size(positions).cast("bigint"),
    }
    return unpack_columns(
        rows.join(positions_to_drop, ["doc", "version"], "left"), output_columns
    )


def _find_repeated_line_positions(
    rows: DataFrame, text: str, min_documents: int, min_length: int
) -> DataFrame:
    lines = rows.select(
        "doc",
        "version",
        F.posexplode(split_lines(F.col("row")[text])).alias("position", "line"),
    )
    lines = with_columns_evaluated_once(
        lines, {"trimmed": F.btrim("line", F.lit(WHITESPACE))}
    )
    long_lines = lines.filter(F.length("trimmed") >= min_length)
    line_hash = digest(ascii_lower(F.col("trimmed"))).alias("hash")
    hashed_lines = materialize(
        long_lines.select("doc", "version", "position", line_hash)
    )

    counts_per_document = hashed_lines.groupBy("hash", "doc").count()
    line_stats = counts_per_document.groupBy("hash").agg(
        F.count("*").alias("n_documents"),
        F.sum("count").alias("n_copies"),
        F.max("doc.key").alias("keeper"),
    )
    repeated_lines = materialize(
        line_stats.filter(F.col("n_documents") >= min_documents)
    )

    occurrences = salted_join(hashed_lines, repeated_lines, ["hash"], count="n_copies")
    duplicates = occurrences.filter(~F.col("doc.key").eqNullSafe(F.col("keeper")))
    positions_to_drop = materialize(
        duplicates.groupBy("doc", "version").agg(
            F.collect_set("position").alias("positions")
        )
    )
    drop_materialized(hashed_lines, repeated_lines)
    return positions_to_drop
