"""Fuzzy line deduplication in Spark SQL using SimHash blocking, edit similarity and connected components.

A line is *normalised* to its lower-case runs of letters, digits and combining marks, joined by single spaces. Each
distinct line is bucketed by every block of its SimHash, or by the full SimHash where a block has too few features.
The buckets link near duplicates cheaply. Lines that are still in different components are then compared using
lower bounds on their edit distance, so no similar pair is missed. That second pass takes quadratic time.
"""

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    nvl,
    posexplode,
    regexp_extract_all,
    reverse,
    rtrim,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from swipewatch.llm.edit_join import find_matching_components
from swipewatch.llm.linking import PairMatcher, merge_components, cluster_similar_items
from swipewatch.llm.rows import (
    DOCUMENT_KEY,
    aside,
    document_key,
    let,
    deduplicate_by_document_key,
    restore_columns,
    stash_columns,
)
from swipewatch.llm.simhash import BLOCK_BITS, HALF_BITS, PARTS, with_simhash
from swipewatch.llm.workspace import Workspace

MAX_HAMMING_DISTANCE = 48

_WORD_CHARACTER = r"[\p{LD}\p{M}]"
# Match words and the spaces between them. Java checks listed Latin-1 characters by table lookup, far faster than categories.
_LATIN_1 = "".join(
    character
    for character in map(chr, range(256))
    if character.isalpha() or character.isdecimal()
)
_PHRASE = f"(?! )(?:[ {_LATIN_1}]+|{_WORD_CHARACTER}+)++"


def normalise(lines: DataFrame, column: str) -> DataFrame:
    """Normalise the lines in ``column``. Lines without words become empty strings."""
    line = col(column)
    extracted = lines.withColumn(
        column, array_join(regexp_extract_all(lower(line), lit(_PHRASE), 0), " ")
    )
    single_spaced = when(
        line.contains("  "), array_join(array_remove(split(line, " "), ""), " ")
    )
    return extracted.withColumn(column, single_spaced.otherwise(rtrim(line)))


def fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return ``DOCUMENT_KEY, line_no, sketch`` for the first occurrence of each non-empty normalised line in keyed texts.

    The sketch holds the line's ``length``, its ``simhash`` and ``quorate``, a bitmask of the blocks with enough features.
    """
    lines = texts.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    digest = xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
    first_occurrence = F.min(struct(*DOCUMENT_KEY, "line_no", "line")).alias("first")
    distinct_lines = (
        normalise(lines, "line")
        .groupBy(*digest)
        .agg(first_occurrence)
        .select("high", "low", "first.*")
    )
    hashed = with_simhash(
        distinct_lines.withColumn("length", F.length("line")).filter("line != ''")
    )
    return hashed.select(
        *DOCUMENT_KEY, "line_no", struct("length", "simhash", "quorate").alias("sketch")
    )


def _lsh_buckets() -> Column:
    """Return a line's bucket keys: each block tagged with its index, or the full SimHash if it has too few features."""
    simhash = col("sketch.simhash")
    quorum_mask = col("sketch.quorate")

    def bucket_key(block_index: int) -> Column:
        block = shiftright(
            simhash[block_index // 2], block_index % 2 * HALF_BITS
        ).bitwiseAND(2**BLOCK_BITS - 1)
        has_quorum = quorum_mask.bitwiseAND(1 << block_index) != 0
        return when(has_quorum, block.bitwiseOR(block_index << BLOCK_BITS)).otherwise(
            xxhash64(simhash)
        )

    return array_distinct(array(*map(bucket_key, range(2 * PARTS))))


def _allowed_edits(
    one_length: Column, other_length: Column, similarity: float
) -> Column:
    return floor((1 - similarity) * greatest(one_length, other_length) + 1e-6).cast(
        "int"
    )


def _may_match(one: Column, other: Column, similarity: float) -> Column:
    hamming_distances = (
        bit_count(one["simhash"][part].bitwiseXOR(other["simhash"][part]))
        for part in range(PARTS)
    )
    max_edits = _allowed_edits(one["length"], other["length"], similarity)
    return (reduce(operator.add, hamming_distances) <= MAX_HAMMING_DISTANCE) & (
        F.abs(one["length"] - other["length"]) <= max_edits
    )


def _wordwise_edit_bound(one: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance by summing the distances between words at the same position."""

    def word_distance(left: Column, right: Column) -> Column:
        return when(left == right, 0).otherwise(
            nvl(levenshtein(left, right), F.length(nvl(left, right)) + 1)
        )

    return aggregate(
        zip_with(one, other, word_distance),
        lit(0),
        lambda acc, distance: acc + distance,
    )


def _greedy_edit_bound(one: Column, other: Column) -> Column:
    """Return an upper bound on the edit distance from a greedy alignment that allows word insertions and deletions."""

    def align_word(state: Column, index: Column) -> Column:
        word = one[index]
        other_word = get(other, state["passed"])

        def advance(num_words: int, edits: Column | int) -> Column:
            return struct(
                (state["passed"] + num_words).alias("passed"),
                (state["edits"] + edits).alias("edits"),
            )

        return (
            when(word == other_word, advance(1, 0))
            .when(
                word == get(other, state["passed"] + 1),
                advance(2, F.length(other_word) + 1),
            )
            .when(
                other_word.isNull() | (get(one, index + 1) == other_word),
                advance(0, F.length(word) + 1),
            )
            .otherwise(advance(1, greatest(F.length(word), F.length(other_word))))
        )

    def add_remaining_cost(state: Column) -> Column:
        remaining_words = F.slice(other, state["passed"] + 1, size(other))
        return (
            state["edits"]
            + F.length(array_join(remaining_words, ""))
            + size(remaining_words)
        )

    initial_state = struct(lit(0).alias("passed"), lit(0).alias("edits"))
    return aggregate(
        sequence(lit(0), size(one) - 1), initial_state, align_word, add_remaining_cost
    )


def _common_prefix_length(one: Column, other: Column) -> Column:
    """Return the character length of the leading words shared by two different lines, including spaces between them."""
    num_common_words = (
        array_position(
            zip_with(one, other, lambda left, right: left.eqNullSafe(right)), False
        )
        - 1
    )
    return F.length(array_join(F.slice(one, 1, num_common_words.cast("int")), " "))


def are_similar(one: Column, other: Column, similarity: float) -> Column:
    """Check whether the edit similarity of two normalised lines is at least ``similarity``.

    Two linear-time word alignments confirm most true matches. The remaining pairs need the quadratic Levenshtein
    comparison, which runs after trimming their common prefix and suffix.
    """
    max_edits = _allowed_edits(F.length(one), F.length(other), similarity)

    def trimmed_lines_match(affix_lengths: Column) -> Column:
        prefix_length = affix_lengths[0]
        trim_length = least(
            affix_lengths[0] + affix_lengths[1], F.length(one), F.length(other)
        )
        trimmed_lines = (
            substring(line, prefix_length + 1, F.length(line) - trim_length)
            for line in (one, other)
        )
        return call_function("levenshtein", *trimmed_lines, max_edits) >= 0

    def words_match(words: Column) -> Column:
        affix_lengths = array(
            _common_prefix_length(words[0], words[1]),
            _common_prefix_length(reverse(words[0]), reverse(words[1])),
        )
        return (
            when(_greedy_edit_bound(words[0], words[1]) <= max_edits, True)
            .when(_wordwise_edit_bound(words[0], words[1]) <= max_edits, True)
            .otherwise(let(affix_lengths, trimmed_lines_match))
        )

    return let(array(split(one, " "), split(other, " ")), words_match)


def _load_line_content(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Load each line's normalised content from the document where it first occurs."""
    lines_by_document = lines.groupBy(*(f"first.{name}" for name in DOCUMENT_KEY))
    lines_by_document = lines_by_document.agg(
        collect_list(struct("node", "sketch", "first.line_no")).alias("wanted")
    )
    joined = deduplicate_by_document_key(
        texts.join(lines_by_document.hint("shuffle_hash"), DOCUMENT_KEY)
    )

    def add_content(text_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda line: line.withField("content", text_lines[line["line_no"]]),
        )

    return normalise(
        joined.select(inline(let(split("text", "\n"), add_content))), "content"
    )


def _completed(
    components: DataFrame,
    loaded_lines: DataFrame,
    similarity: float,
    workspace: Workspace,
) -> DataFrame:
    """Return ``node, component`` after linking every similar pair of lines, including pairs that share no bucket."""
    length = col("sketch.length")
    component = coalesce("component", "node").alias("component")
    edit_budget = _allowed_edits(length, length, similarity).alias("budget")
    lines = workspace.store(
        loaded_lines.join(components, "node", "left").select(
            "node", component, "content", length, edit_budget
        )
    )

    def matches(longer: Column, shorter: Column, overlap: Column) -> Column:
        contents = longer["content"], shorter["content"]
        # Lines with little overlap are rarely similar, so skip the word alignments for them.
        is_within_budget = (
            call_function("levenshtein", *contents, longer["budget"]) >= 0
        )
        return when(overlap > 0.5, are_similar(*contents, similarity)).otherwise(
            is_within_budget
        )

    links = find_matching_components(lines, matches, workspace)
    workspace.release(lines)
    return (
        components
        if links.isEmpty()
        else workspace.store(merge_components(components, links, workspace))
    )


def _find_kept_lines(texts: DataFrame, similarity: float) -> DataFrame:
    """Return ``DOCUMENT_KEY, kept``, where ``kept`` lists the line numbers that occur first in their component."""
    with Workspace(texts.sparkSession) as workspace:
        node = monotonically_increasing_id().alias("node")
        first_occurrence = struct(*DOCUMENT_KEY, "line_no").alias("first")
        lines = workspace.store(
            fingerprint_lines(texts).select(node, "sketch", first_occurrence)
        )
        matcher = PairMatcher(
            partial(_load_line_content, texts=texts),
            partial(_may_match, similarity=similarity),
            partial(are_similar, similarity=similarity),
        )
        with Workspace(texts.sparkSession) as lsh_workspace:
            components = workspace.store(
                cluster_similar_items(lines, _lsh_buckets(), matcher, lsh_workspace)
            )
        components = _completed(
            components, _load_line_content(lines, texts), similarity, workspace
        )
        singletons = lines.join(components, "node", "left_anti").select("first")
        representatives = (
            lines.join(components, "node")
            .groupBy("component")
            .agg(F.min("first").alias("first"))
            .select("first")
        )
        kept_lines = (
            singletons.union(representatives)
            .select("first.*")
            .groupBy(DOCUMENT_KEY)
            .agg(collect_list("line_no").alias("kept"))
        )
        return workspace.keep(kept_lines)


def remove_duplicate_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Deduplicate similar lines, keeping each group's first occurrence in the document with the lowest ``doc_id``.

    Two normalised lines are linked if ``1 - edit_distance / longer_length`` is at least ``similarity``.
    A group is a connected component of those links, within or across documents. The search is exhaustive,
    so it takes time quadratic in the number of distinct lines.

    All other occurrences are removed from ``text``. ``n_lines`` counts the original lines containing a word, and
    ``n_removed_lines`` counts those removed. Lines without a letter or digit are always kept, so null and empty
    texts are unchanged. Rows with the same id and text are deduplicated, and null ids sort last. Lines and texts
    may have any length, and empty input gives empty output.
    """
    kept_lines = _find_kept_lines(documents.select(*document_key(), "text"), similarity)
    df = deduplicate_by_document_key(stash_columns(documents, *document_key())).join(
        kept_lines, DOCUMENT_KEY, "left"
    )
    lines = col("lines")
    kept_line_nos = coalesce("kept", array().cast("array<int>"))
    removed_line_nos = col("gone")
    line_nos = sequence(lit(0), size(lines) - 1)
    df = df.withColumn("lines", split(coalesce(aside("text"), lit("")), "\n"))
    df = df.withColumn(
        "gone",
        F.filter(
            array_except(line_nos, kept_line_nos),
            lambda i: lines[i].rlike(_WORD_CHARACTER),
        ),
    )
    n_removed = size(removed_line_nos).cast("long")
    deduplicated_text = array_join(
        transform(array_except(line_nos, removed_line_nos), lambda i: lines[i]), "\n"
    )
    text = when(n_removed > 0, deduplicated_text).otherwise(aside("text"))
    return restore_columns(
        df,
        text=text,
        n_lines=n_removed + size(kept_line_nos),
        n_removed_lines=n_removed,
    )
