"""Url verdicts against a plain search of the list."""

import re

import pytest

from gaugeflow.llm import url_filter


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    fits = []
    for key, action in rules:
        site, folder = key.split("/", 1)
        if (host == site or host.endswith(f".{site}")) and path.startswith(f"/{folder}"):
            fits.append((len(key), key, action))
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("n_rules", [4, 900])
def test_verdicts_match_a_plain_search(spark, n_rules):
    # Made-up sites; of the folders of each, some are listed.
    sites = [f"site{i}.example.{('com', 'org', 'net')[i % 3]}" for i in range(400)]
    keys = [f"{site}/{folder}" for site in sites for folder in ("", "a/", "a/b/")]
    rules = [(key, "block" if i % 3 else "allow") for i, key in enumerate(keys[:n_rules])] + [("net/", "block"), ("example.org/a/", "allow")]
    urls = [f"https://{www}{site.upper() if i % 5 == 0 else site}{path}" for i, site in enumerate(sites) for www in ("", "www.") for path in ("", "/", "/a/x?b=/a/b/", "/a/b/c#d", "/ab/")]
    urls += [None, "", "no scheme", "http://", "http:///a/", "ftp://net", "ftp://net/", "http://ÉX.net/é/", "http://net:80/", "x://" + "a." * 3000 + "net/" + "a/" * 3000] + urls[:3]
    pages = spark.createDataFrame([(i, url, "kept") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, "key string, action string"))
    found = {row["page_id"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in judged.collect()}
    assert found == {i: plain_verdict(url, rules) for i, url in enumerate(urls)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame([("net/", "block")], "key string, action string")
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []
    assert [row["verdict"] for row in url_filter.judge_urls(pages, rules.limit(0)).collect()] == ["allow"]


def test_a_key_must_end_in_a_slash(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    with pytest.raises(ValueError, match="slash"):
        url_filter.judge_urls(pages, spark.createDataFrame([("a.net/b", "block")], "key string, action string"))


def test_page_verdicts(spark, sf0001):
    rows = url_filter.page_verdicts(spark, sf0001)
    assert rows.columns == ["page_id", "host", "path", "rule", "verdict"]
    urls = dict(spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url").collect())
    assert {row[0]: tuple(row[1:]) for row in rows.collect()} == {page: plain_verdict(url, url_filter.RULES) for page, url in urls.items()}
