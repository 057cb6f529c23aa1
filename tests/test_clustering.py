"""Usage profiles: recovering well-separated groups and labelling them by size.

The phones and volumes are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from linemill.plans import traffic_jobs


def test_every_phone_gets_one_profile_ordered_by_traffic(spark, tables):
    rows = traffic_jobs.phone_usage_clusters(spark, tables).collect()
    phones = [r["phone"] for r in rows]
    assert len(phones) == len(set(phones)) == traffic_jobs.flow_sum_job(spark, tables).count()
    # Labels follow the size of the cluster centre, the mean of the members'
    # log-scaled upload plus download.
    sizes = defaultdict(list)
    for r in rows:
        assert 0 <= r["cluster"] < 4
        sizes[r["cluster"]].append(math.log1p(r["up_flow"]) + math.log1p(r["down_flow"]))
    centre = [sum(sizes[c]) / len(sizes[c]) for c in sorted(sizes)]
    assert centre == sorted(centre)
