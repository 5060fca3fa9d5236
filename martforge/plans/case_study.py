"""The whole dealer study in one job.

The sales mart is built and stored once, then every branch - buyer profiles,
value tiers, retention, purchase cycle and product growth - reads that stored
mart instead of re-joining the five source tables.  Each result is written as
a table next to the mart, and results that build on another one read its stored
table, so nothing is computed twice and no intermediate copy is left behind.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from martforge.plans import buyer_profiles, product_growth, purchase_cycle, retention, value_tiers
from martforge.plans.dealer_mart import MART_CLUSTERING, SALES_MART_TABLE, mart_from_tables
from martforge.sources.storage import MartStore
from martforge.sources.tables import DealerTables

#: Folder (inside the store) holding the results of the study.
STUDY_PREFIX = "dealer_study"


def dealer_case_study(spark: SparkSession, root: str, base_year: int = 2020, next_year: int = 2021,
                      overwrite: bool = False, parallel_writes: int = 4) -> dict[str, DataFrame]:
    """Run the study on the tables in ``root``; returns every stored result by
    name.  ``parallel_writes`` results are written at a time.  Refuses to replace
    a stored mart or result unless ``overwrite``."""
    store = MartStore.for_source(spark, root)
    tables = DealerTables.load(spark, root)
    mart = store.write(mart_from_tables(tables), SALES_MART_TABLE, overwrite, cluster_by=MART_CLUSTERING)

    def keep(results: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Store independent results side by side."""
        with ThreadPoolExecutor(max_workers=min(parallel_writes, len(results))) as pool:
            futures = {name: pool.submit(store.write, df, f"{STUDY_PREFIX}/{name}", overwrite)
                       for name, df in results.items()}
            return {name: future.result() for name, future in futures.items()}

    profile = buyer_profiles.with_age_band(mart)
    stored = keep({
        "value_tier_assignment": value_tiers.assign_tiers(
            tables.members, value_tiers.tier_base(mart, base_year, next_year)),
        "retention_flags": retention.retention_flags(mart, base_year, next_year),
        "product_sales_by_year": product_growth.product_sales_by_year(mart, base_year, next_year),
        "product_sales": product_growth.product_sales(mart),
        "buyer_profile_by_gender": buyer_profiles.buyer_profile(profile, ["gender"]),
        "buyer_profile_by_ageband": buyer_profiles.buyer_profile(profile, ["ageband"]),
        "buyer_profile_by_gender_ageband": buyer_profiles.buyer_profile(profile, ["gender", "ageband"]),
        "buyer_profile_by_year": buyer_profiles.buyer_profile_by_year(profile, base_year, next_year),
        "store_order_dates": purchase_cycle.store_order_dates(mart),
        "store_purchase_cycle": purchase_cycle.purchase_cycle(purchase_cycle.purchase_span(mart)),
    })
    by_year = stored["product_sales_by_year"]
    growths = product_growth.model_growth(by_year)
    stored |= keep({
        "value_tier_summary": value_tiers.tier_summary(stored["value_tier_assignment"], ordered=False),
        "retention_summary": retention.retention_summary(stored["retention_flags"]),
        "brand_growth": product_growth.brand_growth(by_year),
        "model_growth_rank": product_growth.model_growth_rank(growths),
        "top_growth_models": product_growth.top_growth_models(growths),
    })
    return stored | keep({"value_tier_share": value_tiers.tier_share(stored["value_tier_summary"])})


def run_dealer_case_study(spark: SparkSession, root: str, overwrite: bool = True) -> DataFrame:
    """Run the study and return its stored value-tier summary, in tier order."""
    return dealer_case_study(spark, root, overwrite=overwrite)["value_tier_summary"].orderBy("segmentation")
