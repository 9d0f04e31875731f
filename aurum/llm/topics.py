"""A topic for every document, learned from the documents that have one.

The model is naive Bayes on hashed words.  It is fitted in one pass of counting over
all documents with a topic, so it doesn't depend on their order, and its size is the
number of topics times ``WORD_SLOTS``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_SLOTS = 1 << 16
SMOOTHING = 0.005  # counts added to every slot; most slots hold no word, so it must be small


def assign_topics(docs: DataFrame) -> DataFrame:
    """(doc_id, topic, is_given) for every row of ``docs`` (doc_id, text, topic).

    A given topic is kept, in lower case and without outer white space.  The others are
    predicted from the whole text; a text that is null or has no letter has no topic, and
    neither has any if none is given anywhere.  Equal texts get equal predictions.
    """
    given = F.regexp_replace(F.lower("topic"), r"^\s+|\s+$", "")
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"), lambda w: w != "")
    rows = docs.select("doc_id", F.when(given != "", given).alias("topic"),
                       F.when(F.col("text").rlike(r"\p{L}"), words).alias("words"))
    known, unknown = rows.where("topic is not null"), rows.where("topic is null")
    kept = known.select("doc_id", "topic", F.lit(True).alias("is_given"))
    examples = known.where("words is not null")
    topics = [r.topic for r in examples.groupBy("topic").count().orderBy("topic").limit(2).collect()]
    if len(topics) < 2:  # nothing to tell apart
        only = F.lit(topics[0] if topics else None).cast("string")
        guessed = unknown.withColumn("guess", F.when(F.col("words").isNotNull(), only))
    else:
        indexer = StringIndexer(inputCol="topic", outputCol="label", stringOrderType="alphabetAsc").fit(examples)
        model = Pipeline(stages=[HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_SLOTS),
                                 NaiveBayes(smoothing=SMOOTHING)]).fit(indexer.transform(examples))
        names = F.array(*[F.lit(x) for x in indexer.labelsArray[0]])
        scored = model.transform(unknown.withColumn("readable", F.col("words").isNotNull())
                                 .withColumn("words", F.coalesce("words", F.array().cast("array<string>"))))
        guessed = scored.withColumn("guess", F.when(F.col("readable"), F.element_at(names, F.col("prediction").cast("int") + 1)))
    return kept.unionByName(guessed.select("doc_id", F.col("guess").alias("topic"), F.lit(False).alias("is_given")))


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of the staff's notes."""
    return assign_topics(spark.read.parquet(f"{data_dir}/work_notes.parquet"))
