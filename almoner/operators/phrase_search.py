"""Match a table of phrases against a table of texts using an equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from almoner.functions.text import sql_literal
from almoner.operators.frames import (
    run_concurrently,
    materialize,
    repartition_if_small,
    summarize,
)
from almoner.operators.joins import join_with_auto_broadcast, lookup

# Number of leading phrase tokens used to find candidate matches in a text.
PREFIX_TOKENS = 3

_WORD = r"[\p{L}\p{Nd}]"
_TOKEN = sql_literal(f"(?s){_WORD}++|.")


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find the first occurrence of each phrase in each text with no adjacent letter or digit.

    Takes two single-column DataFrames and returns (text, phrase, starts_at), where starts_at is a
    1-based character position. A token is a run of letters and digits or any other single
    character, so a match is a sequence of whole tokens. Joining on the prefix hash at each token
    offset gives the lengths of the phrases with that prefix, and only candidates of those lengths
    are built and looked up.
    """
    phrases = phrases.toDF("phrase").filter("phrase <> ''").distinct()
    texts = (
        texts.toDF("text")
        .distinct()
        .withColumn("text_no", monotonically_increasing_id())
    )
    texts, phrases = run_concurrently(
        lambda: materialize(texts), lambda: materialize(phrases)
    )
    prefixes = phrases.selectExpr(f"{_tokenize_sql('phrase')} AS tokens").selectExpr(
        f"xxhash64(slice(tokens, 1, {PREFIX_TOKENS})) AS lead", "size(tokens) AS span"
    )
    prefix_matches = lookup(
        texts, prefixes.distinct(), "lead", "inner", expand=_prefix_hashes
    )
    candidate_spans = summarize(
        prefix_matches, ["text_no"], places="collect_list(struct(skipped, span))"
    )
    candidates = (
        join_with_auto_broadcast(candidate_spans, texts, "text_no")
        .selectExpr("*", f"{_tokenize_sql('text')} AS tokens")
        .selectExpr("text_no", "tokens", "inline(places)")
        .filter(f"skipped + span <= size(tokens) AND {_no_word_at('skipped + span')}")
        .selectExpr(
            "text_no",
            "skipped",
            "concat_ws('', slice(tokens, skipped + 1, span)) phrase",
        )
    )
    matches = lookup(materialize(candidates), phrases, "phrase", "left_semi")
    first_matches = summarize(matches, ["text_no", "phrase"], skipped="min(skipped)")
    preceding_text = f"concat_ws('', slice({_tokenize_sql('text')}, 1, skipped))"
    return first_matches.join(texts, "text_no").selectExpr(
        "text", "phrase", f"length({preceding_text}) + 1 AS starts_at"
    )


def _prefix_hashes(texts: DataFrame) -> DataFrame:
    """Hash the next 1 to PREFIX_TOKENS tokens at each offset not directly preceded by a word."""
    return (
        repartition_if_small(texts, "text_no")
        .selectExpr("text_no", f"{_tokenize_sql('text')} AS tokens")
        .selectExpr("*", "explode(sequence(0, size(tokens))) AS skipped")
        .filter(_no_word_at("skipped - 1"))
        .selectExpr("*", f"explode(sequence(1, {PREFIX_TOKENS})) AS width")
        .filter("skipped + width <= size(tokens)")
        .selectExpr(
            "text_no", "skipped", "xxhash64(slice(tokens, skipped + 1, width)) AS lead"
        )
    )


def _tokenize_sql(text: str) -> str:
    return f"regexp_extract_all({text}, {_TOKEN}, 0)"


def _no_word_at(token_index: str) -> str:
    return f"(get(tokens, {token_index}) RLIKE {sql_literal(_WORD)}) IS NOT TRUE"
