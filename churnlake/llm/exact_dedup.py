"""Find documents with equal texts.

Documents are first grouped by a 128-bit hash, which moves no text. Only those that share their hash
are then grouped by their bytes as well, so a collision never merges different texts. Both groupings
are partial aggregations, and results come back through joins that spread hot keys, so a group of
any size is fine.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    md5,
    min_by,
    sha2,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from churnlake.llm.texts import lower_ascii, map_texts
from churnlake.operators.joins import lookup_join
from churnlake.session import materialize


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def exact_copies(
    docs: DataFrame,
    ignore_case: bool = False,
    keep_largest: bool = False,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """For each row of ``docs``, the document that stands for all those with the same text.

    ``keep_id`` is the group's smallest id, or its largest with ``keep_largest``, and ``kept`` says
    whether that is the row's own. ``group_size`` counts the group's rows, and ``text_sha256``
    identifies its text. With ``ignore_case``, A-Z are lower-cased first.

    Null and empty texts form one group. A null id is kept only if its group has no other. Repeated
    rows each count, and all get the same answer.
    """
    rows = _flag_duplicate_hashes(
        docs.select("doc_id", "text"), ignore_case, content_hash
    )
    rows = materialize(
        rows.select(
            _doc_id().alias("doc_id"),
            "hash",
            sha2("content", 256).alias("text_sha256"),
            when(col("is_shared"), col("content")).alias("content"),
        )
    )
    members = rows.where(col("content").isNotNull())
    groups = members.groupBy("hash", "content").agg(
        (F.max if keep_largest else F.min)("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )
    alone = rows.where(col("content").isNull()).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    judged = alone.unionByName(
        lookup_join(members, groups, ["hash", "content"], "inner")
    )
    return judged.select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def drop_exact_copies(
    docs: DataFrame,
    ignore_case: bool = False,
    keep_largest: bool = False,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """One row of ``docs`` for each group of ``exact_copies``, even if several have the kept id."""
    rows = _flag_duplicate_hashes(docs, ignore_case, content_hash)
    doc_id = bitwise_not(_doc_id()) if keep_largest else _doc_id()
    preference = struct(doc_id.isNull(), doc_id, xxhash64(col("row").cast("string")))
    # The few members' content is derived again, so that no shuffle carries each text twice.
    text = coalesce(col("row.text").cast("string"), lit(""))
    content = translate(text, ascii_uppercase, ascii_lowercase) if ignore_case else text
    members = rows.where(col("is_shared")).withColumn("content", content.cast("binary"))
    chosen = members.groupBy("hash", "content").agg(
        min_by("row", preference).alias("row")
    )
    return (
        rows.where(col("is_shared").isNull())
        .select("row.*")
        .union(chosen.select("row.*"))
    )


def _doc_id() -> Column:
    return col("row.doc_id").cast("long")


def _flag_duplicate_hashes(
    docs: DataFrame, ignore_case: bool, content_hash: Callable[[Column], Column]
) -> DataFrame:
    """Each ``row`` with its ``content`` and ``hash``. ``is_shared`` is true or else null."""
    content = col("text").cast("string").cast("binary")
    if ignore_case:
        content = map_texts(
            lambda texts: lower_ascii(texts).to_binary(), col("text"), "binary"
        )
    rows = docs.select(
        struct("*").alias("row"),
        coalesce(content, lit(b"")).alias("content"),
    )
    # A hash that can't be null spares the join a filter that would compute it a second time.
    rows = rows.withColumn("hash", coalesce(content_hash(col("content")), lit(b"")))
    hashes = materialize(rows.select("hash"))
    shared = (
        hashes.groupBy("hash")
        .agg((count("*") > 1).alias("is_shared"))
        .where("is_shared")
    )
    return lookup_join(rows, shared, ["hash"], stored_keys=hashes)
