"""All hosts and list entries in these tests are synthetic."""

import random

from tests.llm.corpus import add_conflicting_columns, create_df
from tests.support import after, bag
from tillsift.llm.url_lists import ACTIONS, filter_captures, build_validity_intervals

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = "list_name string, rule string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"


def day(offset):
    return after(days=offset)


def reference_filter_decision(host, path, fetched_at, entries):
    latest = {}
    for entry in sorted(
        entries,
        key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or day(999)),
    ):
        rule_host, _, rule_path = f"{entry[1]}/".partition("/")
        if (
            entry[3] <= fetched_at
            and f".{host}".endswith(f".{rule_host}")
            and f"{path}/".startswith(f"/{rule_path}")
        ):
            latest[entry[:2]] = entry
    active = [
        entry
        for entry in latest.values()
        if entry[2] != "remove" and fetched_at < (entry[4] or day(999))
    ]
    ranked = [
        (rule.count("."), rule.count("/"), action == "block", rule)
        for _, rule, action, _, _ in active
    ]
    return max(ranked)[2:] if ranked else (False, None)


def test_filter_decisions_match_reference_implementation(any_spark):
    rng = random.Random(3)
    hosts = ["a.test", "w.a.test", "x.w.a.test", "aa.test", "test"]
    paths = ["", "/p", "/p/q", "/pq", "/p/q/r"]
    entries = [
        (
            rng.choice(["one", None]),
            rng.choice(hosts) + rng.choice(paths[:3]),
            rng.choice(ACTIONS),
        )
        + (day(rng.randrange(20)), rng.choice([None, day(rng.randrange(25))]))
        for _ in range(150)
    ]
    visits = [
        (rng.choice(hosts), rng.choice(paths), day(rng.randrange(-1, 24)))
        for _ in range(600)
    ]
    captures = [
        (page_id, f"https://{host}{path}", ts)
        for page_id, (host, path, ts) in enumerate(visits)
    ]
    result_df = filter_captures(
        create_df(any_spark, CAPTURES_SCHEMA, captures),
        create_df(any_spark, ENTRIES_SCHEMA, entries + entries[:20]),
    )
    assert bag(result_df, "page_id", "blocked", "rule") == bag(
        (page_id, *reference_filter_decision(*visit, entries))
        for page_id, visit in enumerate(visits)
    )


def test_builds_validity_intervals_and_ignores_invalid_entries(spark):
    entries = [
        ("l", "a.test", "block", day(1)),
        ("l", "HTTP://A.test./", "remove", day(3)),
    ]
    entries += [
        ("l", "a.test", "allow", day(5)),
        ("l", "a.test", "block", day(5), day(7)),
    ]
    entries += [
        ("l", None, "block", day(1)),
        ("l", "a.test", None, day(2)),
        ("l", "b.test", "block", None),
    ]
    assert bag(
        build_validity_intervals(
            add_conflicting_columns(create_df(spark, ENTRIES_SCHEMA, entries))
        )
    ) == bag(
        [
            ("l", "a.test", "block", day(1), day(3)),
            ("l", "a.test", "block", day(5), day(7)),
        ]
    )


def test_filter_preserves_rows_and_columns_of_edge_case_captures(spark):
    cases = [
        (" HTTP://user@WWW.Bad.test.:80//ads/x?q#f", day(1), True),
        ("bad.test/ads/" + "long/" * 100_000, day(1), True),
        ("http://[::1]:8/", None, True),
        ("http://[::1]:8/", None, True),
        ("http://bad.test/ads", None, False),
        ("http://bad.test/ads", after(days=1, microseconds=-1), False),
        ("http://bad.test/ads", day(2), False),
        ("http://bad.test/Ads", day(1), False),
        ("http://bad.test@good.test/ads?u=bad.test/ads", day(1), False),
        ("", day(1), False),
        (None, None, False),
    ]
    entries_df = create_df(
        spark,
        ENTRIES_SCHEMA,
        [
            ("l", "bad.test/ads/", "block", day(1), day(2)),
            ("l", "[::1]", "block", day(1)),
        ],
    )
    captures_df = add_conflicting_columns(
        create_df(spark, CAPTURES_SCHEMA, [(None, url, ts) for url, ts, _ in cases])
    )
    result_df = filter_captures(
        captures_df.selectExpr("*", "1 AS rule", "2 AS blocked"), entries_df
    )
    assert bag(result_df, "url", "fetched_at", "blocked") == bag(cases)
    assert result_df.columns[: len(captures_df.columns)] == captures_df.columns and len(
        set(result_df.columns)
    ) == len(result_df.columns)


def test_empty_tables(spark):
    captures_df = create_df(spark, CAPTURES_SCHEMA, [(1, "http://a.test", day(0))])
    entries_df = create_df(spark, ENTRIES_SCHEMA, [])
    assert bag(filter_captures(captures_df, entries_df), "page_id", "blocked") == bag(
        [(1, False)]
    )
    assert filter_captures(captures_df.limit(0), entries_df).isEmpty()
