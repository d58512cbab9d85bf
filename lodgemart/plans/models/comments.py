"""Rating prediction and theme extraction from review text."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    HashingTF,
    NGram,
    Normalizer,
    RegexTokenizer,
    StopWordsRemover,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.calendar import start_of_day
from lodgemart.functions.filters import has_valid_rating
from lodgemart.operators.joins import null_safe_lookup_join
from lodgemart.sources.scratch import checkpointed, staged
from lodgemart.sources.tables import Source, Tables, open_tables

STARS = range(1, 6)
WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
SENTENCE_END = r"[.!?;\n。！？]+"
# Unigrams and bigrams are hashed into this many features, so the model size is fixed.
NUM_HASH_FEATURES = 2**16
# Maximum total variation distance between a theme word's rating distribution and the overall one.
MAX_THEME_POLARITY = 0.08
# Filler words missing from Spark's default English stop word list.
EXTRA_STOP_WORDS = ("also", "even", "much", "one", "quite", "really", "us")
# Sentiment thresholds: a sentence is praise at or above the first and a complaint below the second.
# Both are set slightly high because the model shrinks predictions towards the high mean rating.
PRAISE, COMPLAINT = 3.75, 2.75


def rating_from_comment(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the predicted and actual rating for each comment written from ``cutoff`` on.

    A large difference between the two indicates a rating that contradicts its text.
    """
    reviews = _commented_reviews(open_tables(spark, source), "review_date")
    predict = train_sentiment_model(
        reviews.filter(F.col("review_date") < start_of_day(cutoff))
    )
    predictions = predict(reviews.filter(F.col("review_date") >= start_of_day(cutoff)))
    return predictions.select(
        "review_id", "rating", F.col("tone").alias("predicted_rating")
    )


def review_themes(
    spark: SparkSession, source: Source, min_comments: int = 5
) -> DataFrame:
    """Aggregate review sentiment per listing and theme.

    Themes are extracted from the comments: they are sentiment-neutral words ("shower" but not
    "superb") that occur in at least ``min_comments`` reviews. The threshold is absolute, so local
    themes are kept regardless of market size. Adjacent theme words form one theme.
    Each sentence is scored separately, so one review can be positive about one theme and negative
    about another. ``tone`` is the mean sentence score, from 1 to 5.
    """
    tables = open_tables(spark, source)
    reviews = _commented_reviews(tables, "listing_id")
    theme_words = staged(_find_theme_words(reviews, min_comments))
    indexed_sentences = F.posexplode(F.split("text", SENTENCE_END)).alias(
        "sentence", "text"
    )
    sentences = reviews.select("review_id", "listing_id", indexed_sentences).filter(
        "text != ''"
    )
    sentiment = F.col("tone")
    return (
        _extract_themes(train_sentiment_model(reviews)(sentences), theme_words)
        .groupBy("listing_id", "theme")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(sentiment >= PRAISE).alias("praise"),
            F.count_if(sentiment < COMPLAINT).alias("complaints"),
            F.round(F.avg(sentiment), 2).alias("tone"),
        )
        .join(tables.keys("listing"), "listing_id", "left_semi")
        .withColumn(
            "verdict",
            F.when(sentiment >= PRAISE, "praised")
            .when(sentiment < COMPLAINT, "faulted")
            .otherwise("mixed"),
        )
    )


def train_sentiment_model(reviews: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit ``rating`` on ``text`` and return a scoring function that adds ``words`` and ``tone``.

    The model is a ridge regression on L1-normalised unigram and bigram frequencies. Bigrams capture
    phrases such as "not bad", and normalisation makes texts of different lengths comparable.
    """
    min_rating, max_rating = reviews.agg(F.min("rating"), F.max("rating")).first()
    if min_rating == max_rating:
        return lambda texts: _compute_term_frequencies(texts).withColumn(
            "tone", F.lit(float(min_rating or 3))
        )
    regression = LinearRegression(
        labelCol="rating", regParam=0.01, maxIter=20, tol=1e-3
    )
    model = regression.fit(_compute_term_frequencies(reviews))
    sentiment = F.least(F.greatest("prediction", F.lit(STARS[0])), F.lit(STARS[-1]))
    return lambda texts: model.transform(_compute_term_frequencies(texts)).withColumn(
        "tone", sentiment
    )


def _commented_reviews(tables: Tables, column: str) -> DataFrame:
    has_text = has_valid_rating() & (F.trim("comment") != "")
    reviews = tables.once("review", "rating", "comment", column, where=has_text)
    return checkpointed(reviews.withColumnRenamed("comment", "text"))


def _build_tokenizer() -> RegexTokenizer:
    return RegexTokenizer(
        inputCol="text", outputCol="words", pattern=f"{WORD_CHAR_PATTERN}+", gaps=False
    )


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    term_extractor = PipelineModel(
        [_build_tokenizer(), NGram(inputCol="words", outputCol="pairs")]
    )
    vectorizer = PipelineModel(
        [
            HashingTF(
                inputCol="terms", outputCol="counts", numFeatures=NUM_HASH_FEATURES
            ),
            Normalizer(inputCol="counts", outputCol="features", p=1.0),
        ]
    )
    return vectorizer.transform(
        term_extractor.transform(texts).withColumn("terms", F.concat("words", "pairs"))
    )


def _extract_themes(sentences: DataFrame, theme_words: DataFrame) -> DataFrame:
    """Return one row per sentence and ``theme``: a single theme word or two adjacent ones."""
    sentence_columns = ["review_id", "sentence", "listing_id", "tone"]
    words = sentences.select(
        *sentence_columns, F.posexplode("words").alias("place", "word")
    )
    matched_words = F.sort_array(F.collect_list(F.struct("place", "word"))).alias(
        "found"
    )
    # Separate adjacent words with a space and all others with a comma.
    separator = "if(get(found, n - 1).place = one.place - 1, ' ', ',')"
    delimited_words = f"transform(found, (one, n) -> {separator} || one.word)"
    themes = (
        f"regexp_extract_all(array_join({delimited_words}, ''), '[^ ,]+( [^ ,]+)?', 0)"
    )
    return (
        null_safe_lookup_join(words, theme_words, "word", "left_semi")
        .groupBy(*sentence_columns)
        .agg(matched_words)
        .selectExpr("listing_id", "tone", f"explode(array_distinct({themes})) AS theme")
    )


def _find_theme_words(reviews: DataFrame, min_comments: int) -> DataFrame:
    """Return each ``word`` whose rating distribution is close to the overall distribution."""
    star_counts = [F.count_if(F.col("rating") == star) for star in STARS]
    star_totals = reviews.agg(*star_counts).first()
    total = max(sum(star_totals), 1)
    doc_freq = F.count("*")
    polarity = (
        sum(
            F.abs(count / doc_freq - overall / total)
            for count, overall in zip(star_counts, star_totals)
        )
        / 2
    )
    return (
        _build_tokenizer()
        .transform(reviews)
        .select("rating", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(doc_freq.alias("uses"), polarity.alias("slant"))
        .filter(F.col("uses") >= min_comments)
        # Relax the threshold for rare words to allow for sampling noise.
        .filter(F.col("slant") <= MAX_THEME_POLARITY + 1 / F.sqrt("uses"))
        .filter(
            ~F.col("word").isin(
                *StopWordsRemover.loadDefaultStopWords("english"), *EXTRA_STOP_WORDS
            )
        )
        .select("word")
    )
