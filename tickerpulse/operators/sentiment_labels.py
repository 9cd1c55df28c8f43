"""Threshold rules on compound scores: labels, highlights and their audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.numeric import clean_score
from tickerpulse.functions.text import col_of

# Label and highlight thresholds on the compound score.
LABEL_THRESHOLD = 0.05
HIGHLIGHT_THRESHOLD = 0.05


def label_for(score: Column | str) -> Column:
    """positive at >= 0.05, negative at <= -0.05, else neutral; null or NaN stays unlabelled."""
    s = clean_score(score)
    return (
        F.when(s >= LABEL_THRESHOLD, "positive")
        .when(s <= -LABEL_THRESHOLD, "negative")
        .when(s.isNotNull(), "neutral")
    )


def highlight_for(score: Column | str) -> Column:
    """green above 0.05, red below -0.05 (strict bounds), else null."""
    s = clean_score(score)
    return F.when(s > HIGHLIGHT_THRESHOLD, "green").when(s < -HIGHLIGHT_THRESHOLD, "red")


def label_sentiment(store: DataFrame) -> DataFrame:
    """One row per distinct arrival_seq: the stored score (NaN as null) and its label."""
    rows = store.select("arrival_seq", "sentiment_score").dropDuplicates(["arrival_seq"])
    return rows.select(
        "arrival_seq",
        clean_score("sentiment_score").alias("sentiment_score"),
        label_for("sentiment_score").alias("label"),
    )


def sentiment_highlight(store: DataFrame) -> DataFrame:
    rows = store.select("arrival_seq", "sentiment_score").dropDuplicates(["arrival_seq"])
    return rows.select(
        "arrival_seq",
        clean_score("sentiment_score").alias("sentiment_score"),
        highlight_for("sentiment_score").alias("highlight"),
    )


def label_consistency_audit(store: DataFrame) -> DataFrame:
    """Rows whose stored label differs from the label their stored score implies."""
    rows = store.select("arrival_seq", "Ticker", "sentiment_score", "sentiment_label").dropDuplicates(
        ["arrival_seq"]
    )
    score = clean_score("sentiment_score")
    label = col_of("sentiment_label")
    expected = label_for("sentiment_score")
    issue = (
        F.when(label.isNotNull() & expected.isNotNull(), "stale")
        .when(expected.isNotNull(), "label_missing")
        .otherwise("score_missing")
    )
    return rows.filter(~label.eqNullSafe(expected)).select(
        "arrival_seq",
        "Ticker",
        score.alias("sentiment_score"),
        "sentiment_label",
        expected.alias("expected"),
        issue.alias("issue"),
    )
