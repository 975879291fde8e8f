"""Groups of companies linked by shared controllers or executives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.components import connected_components
from barsmith.operators.feeds import get_latest_per_code
from barsmith.operators.joins import join_lookup, union_all_by_name
from barsmith.sources.tables import read_table

ROLES = {"listings": ("act_name",), "company_profiles": ("chairman", "manager")}

# Companies and parties share one graph. These node ID prefixes keep a party name from colliding with a company code.
_COMPANY, _PARTY = "c", "p"


def extract_parties(feed: str, df: DataFrame) -> DataFrame:
    """Explode each company's latest feed record into one row per role. `party` is null if the name is missing."""
    return get_latest_per_code(feed, df).select(
        "ts_code", F.explode(F.array(*ROLES[feed])).alias("party")
    )


def find_related_groups(parties: DataFrame) -> DataFrame:
    """Find the connected components of companies linked directly or transitively by shared parties.

    Parties are modelled as nodes, so a party with many companies adds one edge per company instead of one per pair.
    """
    company_node = F.concat(F.lit(_COMPANY), "ts_code")
    party_node = F.concat(F.lit(_PARTY), "party")
    nodes = connected_components(
        parties.select(company_node, F.coalesce(party_node, company_node))
    )
    nodes = nodes.withColumn(
        "ts_code",
        F.when(F.col("node").startswith(_COMPANY), F.substr("node", F.lit(2))),
    )
    groups = nodes.groupBy("component").agg(
        F.min("ts_code").alias("group_code"),
        F.count("ts_code").alias("group_size"),
        F.count_if(F.isnull("ts_code")).alias("party_count"),
    )
    return join_lookup(nodes.dropna(), groups, ["component"], spread_by="ts_code").drop(
        "component", "node"
    )


def control_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of related companies, connected through shared controllers, chairs or managers."""
    return find_related_groups(
        union_all_by_name(
            [extract_parties(feed, read_table(spark, data_dir, feed)) for feed in ROLES]
        )
    )
