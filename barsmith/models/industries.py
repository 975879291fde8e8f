"""Industry classification from company business descriptions."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.text import first_matching_label
from barsmith.models.training import train
from barsmith.operators.feeds import get_latest_per_code
from barsmith.sources.tables import read_industries, read_table
from barsmith.workspace import Workspace, materialize

# Codes whose sixth character is one of these are held out for testing.
TEST_DIGITS = ("0", "5")

# Number of hash buckets for terms. The model stores one weight per industry and bucket.
NUM_HASH_FEATURES = 1 << 17
# Total smoothing pseudo-count per industry, spread evenly over the buckets.
PRIOR_TERMS = 512


def character_bigrams(col_name: str) -> Column:
    """Extract all overlapping letter bigrams from a text column. Chinese has no spaces, so bigrams approximate words."""
    return F.regexp_extract_all(
        F.coalesce(col_name, F.lit("")), F.lit(r"(?=(\p{L}{2}))"), 1
    )


def build_labelled_profiles(profiles: DataFrame, industries: DataFrame) -> DataFrame:
    """Tokenize each code's description into `terms`, and add its known industry and `data_split`."""
    data_split = first_matching_label(
        {
            "unlabelled": F.isnull("industry"),
            "test": F.substring("ts_code", 6, 1).isin(*TEST_DIGITS),
            "train": F.lit(True),
        }
    )
    bigrams = F.concat(
        character_bigrams("main_business"), character_bigrams("business_scope")
    )
    companies = profiles.join(industries, "ts_code", "left").withColumn(
        "pairs", bigrams
    )
    # Represent a missing description with a placeholder term.
    terms = F.when(F.size("pairs") > 0, F.col("pairs")).otherwise(F.lit([""]))
    return companies.select(
        "ts_code", data_split.alias("data_split"), "industry", terms.alias("terms")
    )


def industry_from_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on business descriptions and predict each company's industry, including missing ones."""
    workspace = Workspace(spark, output, "industry_from_profile")
    profiles = get_latest_per_code(
        "company_profiles", read_table(spark, data_dir, "company_profiles")
    )
    companies = materialize(
        build_labelled_profiles(profiles, read_industries(spark, data_dir))
    )
    stages = [
        StringIndexer(inputCol="known_industry", outputCol="label"),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=PRIOR_TERMS / NUM_HASH_FEATURES),
    ]
    training = companies.filter("data_split = 'train'").withColumnRenamed(
        "industry", "known_industry"
    )
    model = train(Pipeline(stages=stages), training, workspace, "industries")
    if model is None:
        return companies.select(
            "ts_code",
            "data_split",
            "industry",
            F.lit(None).cast("string").alias("predicted"),
        )

    labels_by_frequency = model.stages[0].labels
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels_by_frequency
    )
    scored = label_decoder.transform(model.transform(companies))
    predictions = {
        "accuracy": F.col("predicted"),
        "commonest_industry_accuracy": F.lit(labels_by_frequency[0]),
    }
    accuracies = [
        F.avg((F.col("industry") == pred).cast("int")).alias(name)
        for name, pred in predictions.items()
    ]
    test_metrics = scored.filter("data_split = 'test'").agg(
        F.count("*").alias("held_out_cases"), *accuracies
    )
    workspace.report("industries", **test_metrics.first().asDict())
    return scored.select("ts_code", "data_split", "industry", "predicted")
