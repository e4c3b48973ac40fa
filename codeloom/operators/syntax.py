"""Extract tables of syntax facts from source files, parsing each distinct text only once.

Most files are unchanged between commits, and many are duplicated across repositories. Facts are
therefore computed per `text_id` and joined back to the files as the last step.
"""

import ast
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat,
    count,
    desc,
    row_number,
    to_json,
)
from pyspark.sql.types import StructType

from codeloom.functions.identity import blob_id
from codeloom.functions.paths import join_dotted_name, module_name
from codeloom.functions.text import decode_source
from codeloom.kernels import flatten
from codeloom.kernels.trees import FAILURE, failure_rows
from codeloom.operators.relational import (
    join_one_to_many,
    deduplicate_by_key,
    skew_join,
    spread,
)
from codeloom.operators.rowwise import flat_map_rows
from codeloom.schemas import FILE_KEY, SNAPSHOT_FILE_KEY

STATEMENT_KINDS = sorted(kind.__name__ for kind in ast.stmt.__subclasses__())


def located_text_id(content_hash: Column) -> Column:
    """Compute a `text_id` from a content hash and the row's `repo` and `file_path`."""
    return blob_id(concat(to_json(array(*FILE_KEY)).cast("binary"), content_hash))


@dataclass(frozen=True)
class Corpus:
    """A view of source rows as deduplicated texts and the files that contain them.

    Graph IDs depend on the repository and path. With `with_ids`, both are part of the `text_id` and
    syntax rows include graph IDs; otherwise identical content shares one `text_id` regardless of location.
    Set `unique` if the sources contain no duplicate texts, to skip the deduplication shuffle.
    """

    sources: DataFrame
    with_ids: bool = False
    unique: bool = False

    def _text_id(self) -> Column:
        content_hash = blob_id(col("content"))
        return (located_text_id(content_hash) if self.with_ids else content_hash).alias(
            "text_id"
        )

    def restricted_to(self, text_ids: DataFrame) -> "Corpus":
        """Filter the corpus to sources whose `text_id` appears in `text_ids`."""
        keyed = self.sources.select("*", self._text_id())
        matched = skew_join(
            keyed, text_ids.select("text_id").distinct(), ["text_id"], "left_semi"
        )
        return Corpus(matched.drop("text_id"), self.with_ids)

    def joined(self, df: DataFrame) -> "Corpus":
        """Join deduplicated sources to `df`, which must be unique by `text_id`, and repartition across all cores."""
        deduplicated = deduplicate_by_key(
            self.sources.select(self._text_id(), *FILE_KEY, "content"), ["text_id"]
        )
        texts = spread(deduplicated.join(df.hint("merge"), "text_id"), "text_id")
        return Corpus(texts.drop("text_id"), self.with_ids, unique=True)

    def files(self, *extra_cols: Column) -> DataFrame:
        """Return one row per snapshot file, with its `event_time` and `text_id`."""
        return self.sources.select(
            *SNAPSHOT_FILE_KEY, "event_time", self._text_id(), *extra_cols
        ).distinct()

    def texts(self, *extra_keys: str) -> DataFrame:
        """Return one row per combination of `text_id` and `extra_keys`, with the decoded `text`."""
        keep_cols = dict.fromkeys([*extra_keys, *(FILE_KEY if self.with_ids else [])])
        keyed = self.sources.select(self._text_id(), *keep_cols, "content")
        deduplicated = (
            keyed
            if self.unique
            else deduplicate_by_key(keyed, ["text_id", *extra_keys])
        )
        return deduplicated.select(
            "text_id", *keep_cols, decode_source(col("content")).alias("text")
        )

    def facts(
        self, extractor: Callable[[str | None], Iterable[tuple]], schema: StructType
    ) -> DataFrame:
        """Apply `extractor` to each distinct text and return the resulting rows, keyed by `text_id`."""
        return flat_map_rows(self.texts(), ["text_id"], ["text"], extractor, schema)

    def syntax(
        self,
        kinds: Collection[str] | None = None,
        fingerprints: bool = False,
        lines: bool = False,
    ) -> DataFrame:
        """Return one row per AST node visit, keyed by `text_id`.

        Spark cannot push filters or projections down into a Python stage, so pass `kinds` if only some are
        needed. With `with_ids`, set `fingerprints` or `lines` to also include fingerprints or source line text.
        """
        if not self.with_ids:
            return self.facts(partial(flatten.syntax_rows, kinds=kinds), flatten.SYNTAX)
        return flat_map_rows(
            self.texts(),
            keep=["text_id", *FILE_KEY],
            arguments=["text", *FILE_KEY, module_name(col("file_path"))],
            produce=partial(
                flatten.identified_rows,
                kinds=kinds,
                fingerprints=fingerprints,
                lines=lines,
            ),
            schema=flatten.IDENTIFIED_SYNTAX,
        )

    def per_file(self, facts: DataFrame) -> DataFrame:
        """Join per-text facts back to every file with the same `text_id`."""
        return join_one_to_many(self.files(), facts.drop(*FILE_KEY), ["text_id"])


def is_statement() -> Column:
    return col("kind").isin(STATEMENT_KINDS)


def qualname(*suffixes: Column) -> Column:
    """Build a qualified name from the module of the row's `file_path`, its `scope` and any `suffixes`."""
    return join_dotted_name(module_name(col("file_path")), col("scope"), *suffixes)


def find_parse_failures(sources: DataFrame) -> DataFrame:
    """Return each unreadable or invalid file with its error type and position."""
    corpus = Corpus(sources)
    return corpus.per_file(corpus.facts(failure_rows, FAILURE)).select(
        *SNAPSHOT_FILE_KEY,
        "event_time",
        "error_type",
        col("lineno").alias("error_line"),
        col("offset").alias("error_offset"),
        "message",
    )


def rank_syntax_kinds(sources: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` syntax kinds by node count across all snapshots, with the number of files containing each."""
    corpus = Corpus(sources)
    node_counts = (
        corpus.syntax().filter("first_visit").groupBy("text_id", "kind").count()
    )
    file_counts = corpus.files().groupBy("text_id").agg(count("*").alias("copies"))
    order = [desc("nodes"), asc("kind")]
    return (
        node_counts.join(file_counts, "text_id")
        .groupBy("kind")
        .agg(
            F.sum(col("count") * col("copies")).alias("nodes"),
            F.sum("copies").alias("files"),
        )
        .orderBy(*order)
        .limit(top_k)
        .withColumn("place", row_number().over(Window.orderBy(*order)))
    )
