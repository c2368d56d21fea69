"""Cold-start recommendations for products that appeared after a model was trained."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.models import least_squares, recommend
from cartweave.models.factors import FactorModel
from cartweave.models.settings import DEFAULT_SETTINGS, AlsSettings
from cartweave.operators import dictionary, exports, feed
from cartweave.operators.joins import join_lookup
from cartweave.operators.ratings import USER_ITEM_KEYS, build_unit_ratings
from cartweave.sources import filesystem
from cartweave.sources.tables import write_table
from cartweave.workspace import materialize


def extend_and_recommend(
    records: DataFrame,
    product_ids: DataFrame,
    model: FactorModel,
    releases_dir: str,
    k: int = 10,
    penalty: float = DEFAULT_SETTINGS.penalty,
) -> DataFrame:
    """Fold the feed's new source products into the model and return their top-``k`` export rows.

    A source must link to an item that has a factor vector. Existing ids and factors never change.
    The extended model, its id dictionary and the catalog are written as the next version under
    ``releases_dir``. The version is marked complete only after all three are written.
    """
    spark = records.sparkSession
    version_path = filesystem.next_version_path(spark, releases_dir)
    links = materialize(feed.links(records))
    # The model may hold ids no longer in the dictionary; a new key must not inherit their factors.
    reserved_ids = model.vectors().select("id")
    new_ids = dictionary.assign_new_ids(
        product_ids, dictionary.linked_keys(links), reserved_ids
    )
    ids = write_table(product_ids.unionByName(new_ids), version_path, "product_ids")
    catalog = write_table(feed.catalog(records), version_path, "catalog")

    sources = dictionary.with_id(links, ids, "source_asin", "user_id")
    cold_start_links = join_lookup(sources, model.users, "user_id", "left_anti")
    pairs = materialize(
        dictionary.with_id(cold_start_links, ids, "target_asin", "item_id").select(
            *USER_ITEM_KEYS
        )
    )
    settings = AlsSettings(rank=model.rank, penalty=penalty)
    new_users = least_squares.fold_in(
        build_unit_ratings(pairs), model.items, settings
    ).drop("rating_count")
    cold_start_model = FactorModel(new_users, model.items)

    cast_features = F.col("features").cast(
        model.users.schema["features"].dataType.simpleString()
    )
    all_users = model.users.union(new_users.withColumn("features", cast_features))
    FactorModel(all_users, model.items).save(version_path)
    filesystem.mark_complete(spark, version_path)

    rows = exports.export_rows(recommend.top_items(cold_start_model, k), ids, catalog)
    rows_with_asin = dictionary.with_key(rows, ids, "userId", "source_asin")
    return materialize(
        rows_with_asin.select("userId", "source_asin", *rows.columns[1:])
    )
