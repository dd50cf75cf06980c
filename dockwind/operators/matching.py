"""Greedy nearest-first bipartite matching of donors to receivers within each period.

Pairs are ranked by distance, then donor, then receiver. A pair that ranks first among the remaining
candidates of both its members is always selected, so all such mutual best matches can be found at
once with joins. This repeats until no candidates remain. Members at the same site are treated as a
queue, which avoids join fan-out at sites with many members.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, row_number

from dockwind.workspace import scratch, written

MATCH_COLUMNS = ("period", "donor", "receiver", "distance")


def greedy_matching(members: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the `period`, `donor`, `receiver` and `distance` of each matched pair.

    `members` has integer `period`, `member` and `site`, plus `is_donor`, and should be materialized.
    `routes` has `period`, `donor_site`, `receiver_site` and `distance`.
    """
    with scratch(members.sparkSession) as materialize:
        open_routes, matches = materialize(_find_open_routes(members, routes)), []
        while not matches or not open_routes.isEmpty():
            matches.append(materialize(_find_mutual_best_matches(open_routes, members)))
            matched_members = matches[-1].selectExpr(
                "period", "explode(array(donor, receiver)) AS member"
            )
            members = materialize(
                members.join(matched_members, ["period", "member"], "left_anti")
            )
            open_routes = materialize(
                _find_open_routes(members, open_routes.select(*routes.columns))
            )
        return written(reduce(DataFrame.unionByName, matches))


def _select_members_by_role(members: DataFrame, role: str) -> DataFrame:
    return members.filter(col("is_donor") == (role == "donor")).selectExpr(
        "period", f"site AS {role}_site", f"member AS {role}"
    )


def _find_open_routes(members: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each period's routes with members at both ends, plus each queue's length and head."""
    donors, receivers = (
        _select_members_by_role(members, role)
        .groupBy("period", f"{role}_site")
        .agg(count("*").alias(f"{role}s"), F.min(role).alias(f"first_{role}"))
        for role in ("donor", "receiver")
    )
    donor_routes = routes.join(donors, ["period", "donor_site"])
    return donor_routes.join(receivers, ["period", "receiver_site"])


def _find_mutual_best_matches(open_routes: DataFrame, members: DataFrame) -> DataFrame:
    """Match members on routes that rank first for both the donor site and the receiver site.

    If neither site has a distance tie, members are paired in order until one queue is empty.
    Otherwise only the heads of the two queues can safely be matched.
    """
    for role, other_role in (("donor", "receiver"), ("receiver", "donor")):
        site_window = Window.partitionBy("period", f"{role}_site")
        preference_window = site_window.orderBy("distance", f"first_{other_role}")
        open_routes = open_routes.withColumns(
            {
                f"{role}_prefers": row_number().over(preference_window) == 1,
                f"{role}_tied": lead("distance")
                .over(preference_window)
                .eqNullSafe(col("distance")),
            }
        )
    pair_count_sql = "if(donor_tied OR receiver_tied, 1, least(donors, receivers))"
    matches = open_routes.filter("donor_prefers AND receiver_prefers").withColumn(
        "turn", expr(f"explode(sequence(1, {pair_count_sql}))")
    )
    for role in ("donor", "receiver"):
        queue_window = Window.partitionBy("period", f"{role}_site").orderBy(role)
        ranked_members = _select_members_by_role(members, role).withColumn(
            "turn", row_number().over(queue_window)
        )
        matches = matches.join(ranked_members, ["period", f"{role}_site", "turn"])
    return matches.select(*MATCH_COLUMNS)
