"""Tests for URL parsing, rules and priors at different label counts. All hosts are fictional."""

import numpy as np
import pytest

from fleetpulse.llm.host_reputation import (
    ReputationPolicy,
    UrlRule,
    with_url_verdicts,
    compute_host_reputations,
)
from fleetpulse.llm.queries import URL_RULES, label_pages
from tests.building import make_df, collect_sorted
from tests.llm.building import (
    conflicting_columns_preserved,
    get_query_plan,
    with_conflicting_columns,
)

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, good boolean"


def make_labelled_outcomes(spark, label_counts: dict[str, tuple[int, int]]):
    """Build outcomes from (good, bad) page counts per host, plus one unlabelled page."""
    rows = [
        (f"http://{host}/", n < num_good)
        for host, (num_good, num_bad) in label_counts.items()
        for n in range(num_good + num_bad)
    ]
    return make_df(spark, OUTCOMES, [*rows, ("http://undecided.org/", None)])


def test_applies_longest_matching_rule_and_preserves_all_rows(spark, capsys):
    cases = [
        (
            "HTTP://Example.COM/en/1?a=/b#c",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://ÄB.net/es/x\ny", "Äb.net", "/es/x\ny", "net/es/", "block"),
        ("http://a.net/es", "a.net", "/es", None, "allow"),
        ("http://a.com?to=http://b.net/fr/", "a.com", "", None, "allow"),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")),
    ]
    pages = make_df(spark, PAGES, enumerate(case[0] for case in cases))
    passthrough_columns = ["site", "row", "_salt", "share"]
    verdicts = with_url_verdicts(
        with_conflicting_columns(pages, [*passthrough_columns, "host"]),
        make_labelled_outcomes(spark, {}),
        URL_RULES,
    )
    assert [
        row[1:]
        for row in collect_sorted(verdicts, "page_id url host path rule verdict")
    ] == cases
    assert set(collect_sorted(verdicts, "reputation")) == {(0.5,)}
    assert conflicting_columns_preserved(verdicts, passthrough_columns)
    assert not any(
        operator in get_query_plan(verdicts, capsys)
        for operator in ("Python", "Pandas", "InArrow")
    )


def test_hosts_inherit_domain_prior_until_their_own_labels_outweigh_it(spark):
    label_counts = {f"h{n}.spam.co.uk": (1, 19) for n in range(30)}
    label_counts |= {f"h{n}.news{d}.co.uk": (18, 2) for n in range(5) for d in range(5)}
    label_counts |= {
        "honest.spam.co.uk": (400, 0),
        "unlucky.news0.co.uk": (0, 1),
        "10.0.0.1": (0, 50),
    }
    expected = {
        "new.spam.co.uk": ("spam.co.uk", "block"),
        "me@H1.spam.co.uk.:8080": ("spam.co.uk", "block"),
        "honest.spam.co.uk": ("spam.co.uk", "allow"),
        "unlucky.news0.co.uk": ("news0.co.uk", "allow"),
        "www.unseen.org": ("unseen.org", "allow"),
        "10.0.0.1": ("10.0.0.1", "block"),
    }
    pages = make_df(spark, PAGES, enumerate(f"http://{host}/" for host in expected))
    verdicts = with_url_verdicts(pages, make_labelled_outcomes(spark, label_counts))
    assert [
        row[1:] for row in collect_sorted(verdicts, "page_id domain verdict")
    ] == list(expected.values())


def test_recovers_prior_and_has_lower_mse_than_raw_rates(spark):
    rng = np.random.default_rng(1)
    true_rates = rng.beta(6, 4, 600)
    good_counts = rng.binomial(12, true_rates)
    label_counts = {
        f"h{n:03}.a.org": (k, 12 - k) for n, k in enumerate(good_counts.tolist())
    }
    outcomes = make_labelled_outcomes(spark, label_counts)
    rows = collect_sorted(
        compute_host_reputations(make_df(spark, PAGES, []), outcomes),
        "site share evidence",
    )
    _, posterior_means, evidence = map(np.array, zip(*rows))
    assert evidence[0] - 12 == pytest.approx(10, rel=0.25)
    assert np.mean((posterior_means - true_rates) ** 2) < 0.7 * np.mean(
        (good_counts / 12 - true_rates) ** 2
    )


def test_strict_policy_uses_beta_posterior_lower_bound(spark):
    pages = make_df(spark, PAGES, [(1, "http://a.org/")])
    verdicts = with_url_verdicts(
        pages,
        make_labelled_outcomes(spark, {"a.org": (22, 18)}),
        policy=ReputationPolicy(strict=True),
    )
    [(verdict, reputation, bound)] = collect_sorted(
        verdicts, "verdict reputation bound"
    )
    samples = np.random.default_rng(0).beta(
        42 * reputation, 42 * (1 - reputation), 200_000
    )
    assert (verdict, bound) == (
        "block",
        pytest.approx(np.quantile(samples, 0.05), abs=0.005),
    )


def test_empty_input_returns_no_rows(spark):
    assert with_url_verdicts(
        make_df(spark, PAGES, []), make_df(spark, OUTCOMES, [])
    ).isEmpty()


def test_url_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("maybe", "com")


def test_pages_join_labels_on_doc_id_from_url(spark):
    paths = ["/en/1", "/en/2.html?page=1", "/3/#top", "/en/4", "/1/about"]
    pages = make_df(
        spark, PAGES, [(0, None), *((1, f"http://a.org{path}") for path in paths)]
    )
    rows = [(1, 1, 0), (2, 1, 1), (3, 1, None)]
    labels = make_df(spark, "doc_id long, quality int, toxic int", rows)
    assert collect_sorted(label_pages(pages, labels), "good") == [
        (None,),
        (False,),
        (True,),
    ]
