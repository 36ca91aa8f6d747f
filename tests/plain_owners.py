"""Reference record linkage for evaluating owner identity resolution. Compares all pairs of names on each deed."""

from collections import Counter
from math import comb

from pyspark.sql import DataFrame

from deedhouse.functions.plain_sql import owner
from deedhouse.operators.plain_sql import validated_history_sql
from tests.comparing import run_sql

_MENTIONS = f"""
SELECT DISTINCT *, {owner("regexp_replace(owner_name, '[.,]', '', 'g')")} AS core
FROM (SELECT owner_name, parcel_id, sales_date FROM fact_sales LEFT JOIN dim_parcel USING (id)
      UNION ALL SELECT owner_name, parcel_id, sales_date FROM sales_upload
      UNION ALL SELECT owner_name, parcel_id, sales_date FROM ({validated_history_sql("FROM stg_sale_history")}))"""
_LINKS = f"""
WITH mentions AS MATERIALIZED ({_MENTIONS})
SELECT DISTINCT a.core AS one, b.core AS other FROM mentions a JOIN mentions b USING (parcel_id, sales_date)
WHERE a.core <> b.core AND (levenshtein(a.core, b.core) <= 2 OR starts_with(a.core, b.core || ' '))"""


def recall_and_precision(
    identities_df: DataFrame, data_dir: str
) -> tuple[float, float]:
    """Return pairwise recall and precision over distinct normalized owner names.

    Predicted pairs share an owner ID; true pairs belong to the same connected component of the reference links.
    """
    parents = {}

    def find_root(name):
        while name in parents:
            name = parents[name]
        return name

    for link in run_sql(_LINKS, data_dir).to_pylist():
        if (left_root := find_root(link["one"])) != (
            right_root := find_root(link["other"])
        ):
            parents[left_root] = right_root
    owner_ids = dict(identities_df.select("owner_name", "owner_id").collect())
    assignments = {
        (row["core"], owner_ids[row["owner_name"]])
        for row in run_sql(_MENTIONS, data_dir).to_pylist()
        if row["core"]
    }
    assert len(dict(assignments)) == len(assignments), "equal cores must share their id"

    def count_pairs(key_fn):
        return sum(
            comb(size, 2)
            for size in Counter(
                key_fn(*assignment) for assignment in assignments
            ).values()
        )

    true_positives = count_pairs(lambda name, owner_id: (find_root(name), owner_id))
    return true_positives / count_pairs(
        lambda name, _: find_root(name)
    ), true_positives / count_pairs(lambda _, owner_id: owner_id)
