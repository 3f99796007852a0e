"""Exact deduplication by recipes of content-defined chunks, in SQL functions alone.

A text is cut after each sentence whose hash has a certain remainder, so equal passages give equal chunks wherever
they stand. Chunks cross the network once, to verify that those with one fingerprint have one content; where they
do not, the contents are numbered. Fingerprint and number then identify a chunk for certain, and two texts are
equal exactly if their *recipes*, the ordered lists of identifiers, are. No shuffle carries a whole document.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.llm.documents import ROW_KEY, remove_duplicates, select_texts
from gatelens.llm.spans import bind, quoted
from gatelens.operators.lookups import join_lookup, join_salted
from gatelens.runtime import checkpoint

# A sentence or line with its closing marks. Runs without such marks are cut every 1,024 characters.
_SENTENCE = r"[^.\n]{1,1024}+[.\n]{0,8}+|[.\n]{1,1024}+"


@dataclass(frozen=True)
class ExactDedup:
    """Finds equal texts. Chunks have ``sentences`` sentences on average and 16 times as many at most.

    Texts are compared as they are, and null counts as empty. Results do not depend on ``fingerprint_bits``; fewer
    bits only leave more collisions to be resolved.
    """

    sentences: int = 16
    fingerprint_bits: int = 64

    def chunks(self, documents: DataFrame) -> DataFrame:
        """Each row's ``chunk`` at every ``position``, with its ``fingerprint``. An empty text is one empty chunk."""
        rows = select_texts(documents).selectExpr(
            f"{ROW_KEY} AS row_key", "sha2(text, 256) AS text_sha256", "text"
        )
        cut = f"pmod(xxhash64(parts[i - 1]), {self.sentences}) = 0 OR i = size(parts)"
        longest = 16 * self.sentences
        between_cuts = f"""transform(
            sequence(coalesce(get(cuts, k - 1), 0), stop - 1, {longest}),
            skipped -> concat_ws('', slice(parts, skipped + 1, least({longest}, stop - skipped))))"""
        chunks = bind(
            f"flatten(transform(cuts, (stop, k) -> {between_cuts}))",
            parts=f"IF(text = '', array(''), regexp_extract_all(text, {quoted(_SENTENCE)}, 0))",
            cuts=f"filter(sequence(1, size(parts)), i -> {cut})",
        )
        exploded = rows.selectExpr(
            "row_key", "text_sha256", f"posexplode({chunks}) AS (position, chunk)"
        )
        return exploded.withColumn(
            "fingerprint",
            F.expr(f"shiftright(xxhash64(chunk), {64 - self.fingerprint_bits})"),
        )

    def recipes(self, documents: DataFrame) -> DataFrame:
        """The ``recipe`` and ``text_sha256`` of each distinct row, and how often the row ``repeats``."""
        chunks = self.chunks(documents)
        contents = chunks.groupBy("fingerprint").agg(
            F.expr("sort_array(collect_set(chunk)) AS contents")
        )
        collisions = checkpoint(
            contents.filter("size(contents) > 1").selectExpr(
                "fingerprint", "posexplode(contents) AS (variant, chunk)"
            )
        )
        identified = join_lookup(chunks, collisions, ["fingerprint", "chunk"], "left")
        listed = identified.groupBy("row_key", "text_sha256").agg(
            F.expr("count_if(position = 0) AS repeats"),
            F.expr(
                "sort_array(collect_set(struct(position, fingerprint, coalesce(variant, 0) AS variant))) AS steps"
            ),
        )
        recipe = "transform(steps, step -> struct(step.fingerprint, step.variant))"
        return listed.selectExpr(
            "row_key", "text_sha256", "repeats", f"{recipe} AS recipe"
        )

    def groups(self, documents: DataFrame) -> DataFrame:
        """One row for each input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

        Of equal texts the largest id stays, and a null id is smaller than any other. A repeated row counts each
        time and gets the same result each time. An empty table gives an empty result.
        """
        each_row = self._verdicts(documents).withColumn(
            "repeat", F.expr("explode(sequence(1, repeats))")
        )
        return each_row.select(
            "row_key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """One row of each text, with all its columns. A row that stays and is repeated stays once."""
        return remove_duplicates(documents, self._verdicts(documents))

    def _verdicts(self, documents: DataFrame) -> DataFrame:
        recipes = checkpoint(self.recipes(documents))
        groups = recipes.groupBy("recipe").agg(
            F.expr("max(row_key.doc_id) AS largest"),
            F.expr("sum(repeats) AS copies"),
            F.expr("count(*) AS count"),
        )
        shared = checkpoint(groups.filter("count > 1"))
        return join_salted(
            recipes, shared, ["recipe"], "left", counts=shared, stored=True
        ).selectExpr(
            "row_key",
            "repeats",
            "text_sha256",
            "coalesce(copies, repeats) AS group_size",
            "coalesce(largest, row_key.doc_id) AS keep_id",
            "keep_id <=> row_key.doc_id AS kept",
        )
