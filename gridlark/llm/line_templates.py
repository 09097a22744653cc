"""Boilerplate line removal, including lines that differ in names, dates or numbers.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", 2017). The first
level is a line's token count, the following levels are its leading tokens, and only lines in the
same leaf can share a template. Within a leaf, a token becomes a variable field if it is rare at its
position relative to the rest of its line, regardless of corpus size. Using frequency counts instead
of merging lines incrementally makes templates independent of row order and allows a leaf to be
processed by any number of tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.columns import as_column, unique_column_name
from gridlark.llm.minhash import find_near_duplicate_groups
from gridlark.llm.tasks import join_small_lookup, configure_small_reads
from gridlark.llm.words import ASCII_WHITESPACE, normalize_whitespace
from gridlark.sources.scratch import materialize, scratch_scope

FIELD_PLACEHOLDER = "<*>"
# Tokens that are always treated as variable fields: those with a digit, e-mail addresses and URLs.
FIELD_PATTERN = r"[0-9]|.@.|://"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for grouping lines into recurring templates.

    ``leading_tokens`` is the depth of the tree below the token count. A template is recurring if it
    appears in at least ``min_documents`` documents. Exact duplicate documents count once, as they are no
    evidence of boilerplate. For templates in fewer than ``near_copies_below`` documents, near-duplicates
    detected by MinHash also count once.

    ``similarity`` is the fraction of a line's tokens that form its core: first those matching
    ``field_pattern``, then those with the highest document frequency at their position. Any other token
    is variable if it is at most half as frequent as the rarest core token, or too rare to be part of a
    recurring template. Unless ``similarity`` is 1, even a short line may have one variable token after
    the leading tokens.

    A line that is mostly fields and has no letters outside them, such as a row of numbers, must match exactly.
    """

    leading_tokens: int = 2
    min_documents: int = 3
    similarity: float = 0.7
    field_pattern: str = FIELD_PATTERN
    near_copies_below: int = 0


def find_recurring_templates(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each recurring ``template`` with its ``documents`` and ``lines`` counts."""
    with scratch_scope() as scope:
        _, shapes = _parse_templates(docs, rules, id_column, text_column)
        return scope.keep(
            shapes.select(
                "template", "documents", F.col("template_lines").alias("lines")
            ).distinct()
        )


def drop_recurring_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines matching a recurring template from every text, and add ``n_lines`` and ``n_dropped``.

    With ``keep_first``, each template's first occurrence in the document with the lowest id is kept.

    Texts are split on line feeds, and lines are compared by token, ignoring whitespace differences.
    Blank lines are always kept, as are lines that repeat in too few documents. Every row is
    returned: a null text stays null and has zero lines, and a text with all lines removed becomes
    empty. Texts and lines are never truncated. Null ids sort first, duplicate rows get the same
    result, and empty input gives empty output. Existing ``n_lines`` and ``n_dropped`` columns are
    replaced, and all other columns pass through.
    """
    text = as_column(text_column)
    hash_column = unique_column_name("text_hash", docs)
    dropped_column = unique_column_name("dropped", docs)
    with scratch_scope() as scope:
        candidates, shapes = _parse_templates(docs, rules, id_column, text_column)
        lines_to_drop = join_small_lookup(
            candidates,
            shapes.select("shape", "lines", "first"),
            ["shape"],
            "inner",
            "lines",
        )
        if keep_first:
            lines_to_drop = lines_to_drop.where(_line_position() != F.col("first"))
        removals = scope.keep(
            lines_to_drop.groupBy("id", "text_hash").agg(
                F.collect_set("line_no").alias("dropped")
            )
        )

    docs_with_removals = join_small_lookup(
        docs.withColumn(hash_column, F.xxhash64(text)),
        removals.toDF(id_column, hash_column, dropped_column),
        [id_column, hash_column],
        frequency=F.lit(1),
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), dropped_column
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    # Bind the lines as a lambda argument to split once. As a column, a downstream filter would re-split for every line.
    cleaned_text = F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    output_columns = {
        text_column: F.when(F.col(dropped_column).isNotNull(), cleaned_text).otherwise(
            text
        ),
        "n_lines": F.coalesce(_count_occurrences(text, "\n") + 1, F.lit(0)),
        "n_dropped": F.coalesce(F.array_size(dropped_column), F.lit(0)),
    }
    return docs_with_removals.withColumns(output_columns).drop(
        hash_column, dropped_column
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _line_position() -> Column:
    return F.struct("id", "text_hash", "line_no")


def _parse_templates(
    docs: DataFrame, rules: TemplateRules, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines and the distinct shapes that belong to a recurring template.

    A shape is a line with the tokens matching ``field_pattern`` masked.
    """
    configure_small_reads(docs.sparkSession)
    candidates = _lines_in_shared_leaves(docs, rules, id_column, text_column)
    shapes = materialize(
        candidates.groupBy("shape", "leaf", "masked", "worded").agg(
            F.count_distinct("text_hash").alias("documents"),
            F.count("*").alias("lines"),
        )
    )
    templates = _extract_templates(shapes, rules)
    candidates = candidates.select("id", "text_hash", "line_no", "shape")
    parsed_lines = join_small_lookup(
        candidates, templates.drop("template"), ["shape"], "inner", "lines"
    )
    template_stats = parsed_lines.groupBy("template_id").agg(
        F.count_distinct("text_hash").alias("documents"),
        F.count("*").alias("template_lines"),
        F.min(_line_position()).alias("first"),
    )
    recurring = materialize(
        template_stats.where(F.col("documents") >= rules.min_documents)
    )
    if rules.near_copies_below > rules.min_documents:
        recurring = _filter_recurring_after_dedup(
            recurring,
            parsed_lines,
            docs.select(as_column(text_column).alias("text")),
            rules,
        )
    return candidates, materialize(
        join_small_lookup(
            templates, recurring, ["template_id"], "inner", "template_lines"
        )
    )


def _filter_recurring_after_dedup(
    recurring: DataFrame,
    parsed_lines: DataFrame,
    texts: DataFrame,
    rules: TemplateRules,
) -> DataFrame:
    """Drop rare templates that no longer recur when near-duplicate documents are counted once."""
    is_rare = F.col("documents") < rules.near_copies_below
    rare_lines = materialize(
        join_small_lookup(
            parsed_lines,
            recurring.where(is_rare),
            ["template_id"],
            "inner",
            "template_lines",
        )
    )
    if rare_lines.isEmpty():
        return recurring
    candidate_hashes = materialize(rare_lines.select("text_hash").distinct())
    candidate_docs = join_small_lookup(
        texts.withColumn("text_hash", F.xxhash64("text")),
        candidate_hashes,
        ["text_hash"],
        "inner",
    )
    groups = find_near_duplicate_groups(candidate_docs, id_column="text_hash")
    duplicates = materialize(
        groups.where("NOT kept").select("text_hash", "component_id").distinct()
    )
    deduplicated_counts = (
        join_small_lookup(rare_lines, duplicates, ["text_hash"])
        .groupBy(*recurring.columns)
        .agg(
            F.count_distinct(F.coalesce("component_id", "text_hash")).alias("unrelated")
        )
    )
    confirmed = deduplicated_counts.where(
        F.col("unrelated") >= rules.min_documents
    ).drop("unrelated")
    return materialize(recurring.where(~is_rare).unionByName(confirmed))


def _lines_in_shared_leaves(
    docs: DataFrame, rules: TemplateRules, id_column: str, text_column: str
) -> DataFrame:
    """Assign each non-blank line to a leaf, and materialize the lines in leaves large enough to recur."""

    def mask_fields(tokens: Column) -> Column:
        return F.transform(
            tokens,
            lambda token: F.when(
                token.rlike(rules.field_pattern), FIELD_PLACEHOLDER
            ).otherwise(token),
        )

    text, line = as_column(text_column), F.col("line")
    leading_tokens = F.split(F.substring_index(line, " ", rules.leading_tokens), " ")
    lines = (
        docs.select(
            as_column(id_column).alias("id"),
            F.xxhash64(text).alias("text_hash"),
            text.alias("text"),
        )
        .select(
            "id",
            "text_hash",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .where(F.btrim(line, F.lit(ASCII_WHITESPACE)) != "")
        .withColumn("line", normalize_whitespace(line))
        .withColumn(
            "leaf",
            F.xxhash64(_count_occurrences(line, " "), mask_fields(leading_tokens)),
        )
    )
    frequent_leaves = materialize(
        lines.groupBy("leaf").count().where(F.col("count") >= rules.min_documents)
    )
    candidates = join_small_lookup(
        lines, frequent_leaves, ["leaf"], "inner", "count"
    ).withColumn("masked", mask_fields(F.split(line, " ")))
    # A line that is mostly fields and has no words, such as a row of numbers, is content and must match exactly.
    masked_line = F.array_join("masked", " ")
    is_maskable = (
        2 * F.size(F.array_remove("masked", FIELD_PLACEHOLDER)) >= F.size("masked")
    ) | masked_line.rlike(r"\p{L}")
    masked_candidates = candidates.withColumn("worded", is_maskable).withColumn(
        "masked", F.when(F.col("worded"), masked_line).otherwise(line)
    )
    return materialize(
        masked_candidates.withColumn("shape", F.xxhash64("masked")).drop(
            "line", "count"
        )
    )


def _extract_templates(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the shapes whose template is frequent enough to possibly recur, with that ``template`` and its id.

    The field values of a frequent template can outnumber the constant tokens of a rarer one in the same
    leaf, so in each leaf where templates are found, the unmatched shapes are recounted on their own.
    """
    results = []
    while not results or not shapes.isEmpty():
        candidates = materialize(
            _mask_variables(shapes, rules).withColumn(
                "template_id", F.xxhash64("template")
            )
        )
        frequent_templates = _filter_frequent_keys(candidates, "template_id", rules)
        matched = materialize(
            join_small_lookup(
                candidates, frequent_templates, ["template_id"], "inner", "votes"
            )
        )
        results.append(matched.select("shape", "lines", "template", "template_id"))
        same_leaf_shapes = join_small_lookup(
            shapes, matched.select("leaf").distinct(), ["leaf"], "inner"
        )
        with_template_id = join_small_lookup(
            same_leaf_shapes,
            matched.select("shape", "template_id"),
            ["shape"],
            frequency=F.lit(1),
        )
        shapes = materialize(
            with_template_id.where(F.col("template_id").isNull()).drop("template_id")
        )
    return reduce(DataFrame.union, results)


def _filter_frequent_keys(df: DataFrame, key: str, rules: TemplateRules) -> DataFrame:
    """Return the ``key`` values whose summed document count, ``votes``, is at least ``min_documents``."""
    key_counts = df.groupBy(key).agg(F.sum("documents").alias("votes"))
    return materialize(key_counts.where(F.col("votes") >= rules.min_documents))


def _mask_variables(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Build a ``template`` by masking variable tokens, for each shape whose core is frequent enough to recur."""
    shape_columns = ["shape", "leaf", "worded", "lines", "documents"]
    tokens = shapes.select(
        "*", F.posexplode(F.split("masked", " ")).alias("position", "token")
    ).select(
        *shape_columns,
        "position",
        "token",
        F.xxhash64("leaf", "position", "token").alias("cell"),
    )
    token_counts = join_small_lookup(
        tokens,
        _filter_frequent_keys(tokens, "cell", rules),
        ["cell"],
        frequency="votes",
    ).fillna(0, ["votes"])
    shape_tokens = token_counts.groupBy(*shape_columns).agg(
        F.sort_array(F.collect_list(F.struct("position", "token", "votes"))).alias(
            "tokens"
        ),
        F.sort_array(
            F.collect_list(F.when(F.col("token") != FIELD_PLACEHOLDER, F.col("votes")))
        ).alias("ranked"),
    )
    max_variables = F.size("tokens") - F.ceil(
        F.round(F.size("tokens") * rules.similarity, 6)
    ).cast("int")
    max_variables = F.when(
        F.col("worded"), F.greatest(max_variables, F.lit(int(rules.similarity < 1)))
    ).otherwise(0)
    min_core_count = F.coalesce(
        F.get("ranked", F.least(max_variables, F.size("ranked") - 1)), "documents"
    )

    def mask_rare_token(entry: Column) -> Column:
        return F.when(2 * entry.votes > F.col("core_votes"), entry.token).otherwise(
            FIELD_PLACEHOLDER
        )

    candidates = shape_tokens.withColumn("core_votes", min_core_count).where(
        F.col("core_votes") >= rules.min_documents
    )
    return candidates.select(
        *shape_columns,
        F.array_join(F.transform("tokens", mask_rare_token), " ").alias("template"),
    )
