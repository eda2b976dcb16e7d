"""Exact duplicates by content-defined chunk recipes, with DataFrame functions only.

A text is cut where a few characters in a row fall into fixed classes, so a cut depends on the
content beside it alone, and texts that share a long part share its chunks. Chunks are named by
a 64-bit hash and deduplicated where they are read, so each distinct chunk moves once, to find
names that stand for different chunks; those chunks are told apart by a digest. What names a
chunk after that is its verified identifier. Texts are equal if their recipes, the ordered
lists of identifiers, are equal. Long texts themselves never move again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probe_analytics.sources.sinks import write_table

#: A cut in Latin letters: a word's end and the next one's beginning, of a kind that comes about once in a few hundred characters.
LATIN_CUT = r"(?<=[aeiou][nrst] [a-h][aeiou])"
#: A cut in any other script: before two characters that come again shortly after.
OTHER_CUT = r"(?=([^\x00-\x{24F}]{2}).{2,8}\1)"
#: A chunk has 1,024 to 8,192 characters (the last one may be shorter) and ends at the first cut.
CHUNK = rf"(?s).{{1024,8192}}?(?:{LATIN_CUT}|{OTHER_CUT}|\z)|.{{1,8192}}"

#: Groups with more than one in this many of all rows are joined by broadcast, so that their rows need
#: not meet in one task; there are always fewer such groups than this.
MOST_LARGE = 1000


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined, they are the text. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def shared_names(docs: DataFrame, text: Column) -> list[int]:
    """Names that stand for more than one chunk.

    Among n chunks, n^2 / 2^65 are expected: none in a billion, a few hundred in 10^11.
    """
    distinct = docs.select(F.explode(chunks(text)).alias("chunk")).select(F.xxhash64("chunk").alias("name"), "chunk").distinct()
    return [row.name for row in distinct.groupBy("name").count().where("count > 1").select("name").collect()]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Columns doc_id, keep_id, group_size, kept, text_sha256: one row for each row of `docs`.

    Texts are equal if all their bytes are; null counts as empty. Of equal texts, the largest
    `doc_id` is kept; rows that repeat this id and text are all marked as kept. A group in
    which every id is null keeps all its rows.
    """
    text = F.coalesce("text", F.lit(""))
    shared = shared_names(docs, text)

    def identifier(chunk: Column) -> Column:
        name = F.xxhash64(chunk)
        return F.struct(name, F.when(name.isin(shared), F.sha2(chunk, 256))) if shared else name

    recipes = write_table(
        docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.transform(chunks(text), identifier).alias("recipe")),
        "exact_dedup_recipes",
    )
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = write_table(groups, "exact_dedup_groups")
    large = F.col("group_size") > recipes.count() / MOST_LARGE
    common = groups.where(large)
    rare = recipes.join(F.broadcast(common.select("recipe")), "recipe", "left_anti").join(groups.where(~large), "recipe")
    return recipes.join(F.broadcast(common), "recipe").unionByName(rare).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
