"""Archives, url verdicts and tool calls over small made-up tables."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import math
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from codebridge.llm import host_reputation, tool_calls, warc_archive

PAGES = [
    (1, "http://a.example/1", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://a.example/x y\r\nz", None), (4, "", ""),
    (5, "http://a.example/5", "é" * 40_000), (5, "http://a.example/5", "é" * 40_000), (5, "http://b.example/", "other"),
    (None, "http://c.example/", "<p>one</p>"), (None, None, "alone"), (None, None, "alone"), (-7, "u", "\r\n\r\n\x00"),
]


@pytest.mark.parametrize("least_revisit", [0, 5])
def test_archive_round_trip(spark, tmp_path, least_revisit):
    pages = spark.createDataFrame(PAGES, "id long, url string, html string")
    sizes = {"file_bytes": 300, "shard_bytes": 100, "least_revisit": least_revisit}
    manifest = warc_archive.write_archive(pages, f"{tmp_path}/a", **sizes)
    found = warc_archive.read_archive(manifest, f"{tmp_path}/a").collect()
    payloads = [(i, (html or "").encode()) for i, _, html in PAGES]
    digest = {p: base64.b32encode(hashlib.sha1(p).digest()).decode() for _, p in payloads}

    def order(row: tuple) -> tuple:
        return tuple((v is not None, v) for v in row)

    assert sorted(((r["id"], r["payload_bytes"], r["payload_digest"]) for r in found), key=order) == sorted(
        ((i, len(p), digest[p]) for i, p in payloads), key=order
    )
    for payload in digest:
        same = [r for r in found if r["payload_digest"] == digest[payload]]
        ids = [i for i, p in payloads if p == payload and i is not None]
        responses = [r["id"] for r in same if r["record_type"] == "response"]
        if len(payload) < least_revisit:
            assert len(responses) == len(same)
        else:
            assert responses == [min(ids, default=None)]
            assert {r["refers_to"] for r in same if r["record_type"] == "revisit"} <= {min(ids, default=None)}

    again = warc_archive.write_archive(pages.repartition(5), f"{tmp_path}/b", **sizes)
    names = sorted(r["file"] for r in again.collect())
    assert len(names) > 3 and names == sorted(p.name for p in Path(tmp_path, "a").glob("*.gz"))
    assert all(Path(tmp_path, "a", n).read_bytes() == Path(tmp_path, "b", n).read_bytes() for n in names)


def test_every_record_has_its_own_name(spark, tmp_path):
    """Also repeated rows and rows without an id, which are spread over shards like others."""
    rows = PAGES + [(None, "u", f"page {i}") for i in range(50)]
    manifest = warc_archive.write_archive(spark.createDataFrame(rows, "id long, url string, html string"), f"{tmp_path}/a", shard_bytes=100)
    heads = [gzip.decompress(p.read_bytes()) for p in Path(tmp_path, "a").glob("*.gz")]
    names, referred = (re.findall(field + rb": (<[^>]*>)", b"".join(heads)) for field in (rb"WARC-Record-ID", rb"WARC-Refers-To"))
    assert len(set(names)) == len(names) == len(rows)
    revisits = re.findall(rb"WARC-Type: revisit\r\nWARC-Record-ID: (<[^>]*>)", b"".join(heads))
    assert len(revisits) == len(referred) == 5 and set(referred) <= set(names) - set(revisits)
    assert manifest.where("shard > 0").count() > 3
    assert not list(Path(tmp_path, "a").glob("_temporary*"))


def test_archive_keeps_large_ids(spark, tmp_path):
    """Ids that double precision can't hold."""
    first = (1 << 62) + 1
    rows = [(first + i, "u", "<p>one</p>") for i in range(3)] + [(first + 9, "u", "other"), (None, "u", "alone")]
    manifest = warc_archive.write_archive(spark.createDataFrame(rows, "id long, url string, html string"), f"{tmp_path}/a")
    found = warc_archive.read_archive(manifest, f"{tmp_path}/a").collect()
    assert {(r["id"], r["record_type"], r["refers_to"]) for r in found} == {
        (None, "response", None), (first, "response", None), (first + 9, "response", None),
        (first + 1, "revisit", first), (first + 2, "revisit", first),
    }


def test_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "id long, url string, html string")
    assert warc_archive.read_archive(warc_archive.write_archive(pages, str(tmp_path / "a")), str(tmp_path / "a")).count() == 0


def test_url_rules_and_parts(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "org/x")]
    cases = {
        "http://WWW.Example.NET/en/1?q=/fr/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de#/en/": ("example.net", "/de", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://a.org?/x": ("a.org", "", None, "allow"),
        "a://b://c/": ("b:", "//c/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, None, 9) for u in cases], "url string, bad boolean, host int")
    found = host_reputation.judge(pages, rules).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == cases


def test_hosts_lean_on_their_domain(spark):
    """Many bad pages block a host; one bad page does not, unless its domain is bad throughout."""
    counts = {"bad.fair.com": (40, 40), "new.fair.com": (1, 1), "good.fair.com": (900, 2), "new.foul.co.uk": (1, 1), "mute.foul.co.uk": (0, 0)}
    counts |= {f"h{i}.foul.co.uk": (30, 29) for i in range(9)} | {f"h{i}.fair.com": (30, 0) for i in range(40)}
    rows = [(f"http://{h}/", i < bad) for h, (n, bad) in counts.items() for i in range(n)] + [("http://mute.foul.co.uk/", None)]
    judged = host_reputation.judge(spark.createDataFrame(rows, "url string, bad boolean"), [])
    verdicts = {r["host"]: (r["verdict"], r["share"]) for r in judged.distinct().collect()}
    assert verdicts["bad.fair.com"][0] == "block" and verdicts["good.fair.com"][0] == "allow"
    assert verdicts["new.fair.com"][1] < verdicts["new.foul.co.uk"][1]
    assert verdicts["mute.foul.co.uk"][1] > 0.5
    assert judged.count() == len(rows)
    assert host_reputation.judge(spark.createDataFrame([], "url string, bad boolean"), []).count() == 0


def _shrunk(groups, priors):
    """Posterior parameters of (pages, bad ones) by name, in plain Python."""
    beyond = scale = 0.0
    for name, (n, bad) in groups.items():
        p = priors[name]
        beyond += (bad - n * p) ** 2 - n * p * (1 - p)
        scale += n * p * (1 - p) * (n - 1)
    strength = 1 / min(max(beyond / (scale or 1), 0.001), 0.5) - 1
    return {k: (bad + strength * priors[k], n - bad + strength * (1 - priors[k])) for k, (n, bad) in groups.items()}


def test_reputations_equal_a_plain_recomputation(spark):
    hosts = {"a.x.com": (30, 20), "b.x.com": (5, 0), "y.com": (200, 3), "c.z.org": (1, 1), "d.z.org": (12, 11), "w.org": (0, 0)}
    domain = {h: ".".join(h.split(".")[-2:]) for h in hosts}

    def totals(key):
        return {k: tuple(map(sum, zip(*(c for h, c in hosts.items() if key(h) == k)))) for k in {key(h) for h in hosts}}

    n, bad = map(sum, zip(*hosts.values()))
    suffixes = totals(lambda h: h[-3:])
    suffix = {k: a / (a + b) for k, (a, b) in _shrunk(suffixes, dict.fromkeys(suffixes, (bad + 0.5) / (n + 10))).items()}
    domains = totals(domain.get)
    share = {k: a / (a + b) for k, (a, b) in _shrunk(domains, {d: suffix[d[-3:]] for d in domains}).items()}
    expected = _shrunk(hosts, {h: share[domain[h]] for h in hosts})

    rows = [(f"http://{h}/", i < bad) for h, (n, bad) in hosts.items() for i in range(n)] + [("http://w.org/", None)]
    found = host_reputation.host_reputations(spark.createDataFrame(rows, "url string, bad boolean")).collect()
    assert {r["host"] for r in found} == set(hosts)
    for r in found:
        a, b = expected[r["host"]]
        odds = math.log(a / b) - 1.645 * math.sqrt(1 / a + 1 / b)
        assert (r["share"], r["least_share"]) == (pytest.approx(a / (a + b)), pytest.approx(1 / (1 + math.exp(-odds))))


SCHEMAS = {"add": {"type": "object", "properties": {"n": {"type": "integer"}}, "required": ["n"], "additionalProperties": False}}
CALLS = "call_id string, parent_id string, conv_id long, turn long, name string, arguments string"


def test_linked_calls(spark):
    """Calls made up for the test, some of them broken on purpose."""
    good = '{ "n": 1 }'
    rows = [("a", None), ("b", "a"), ("c", "b"), ("lost", "nobody"), ("x", "y"), ("y", "x"), ("z", "y"), (None, "a"), (None, None)]
    calls = [(i, p, 1, 3, "add", good) for i, p in rows] + [("a", None, 1, 9, "add", "{}")]
    broken = ['{"n": true}', '{"n": 1, "n": 2}', '{"n": NaN}', '{"n": 1, "m": 2}', "{}", "[", None]
    calls += [(f"w{k}", None, 2, 1, "add", text) for k, text in enumerate(broken)] + [("tool", None, 2, 1, "sub", good)]
    calls += [(f"chain{k}", f"chain{k - 1}", 3, k, "add", good) for k in range(70)]
    results = [("a", 1, 5, "é"), ("a", 1, 4, "first"), ("other", 1, 4, "r"), (None, 1, 4, "r")]
    results = spark.createDataFrame(results, "call_id string, conv_id long, turn long, content string")
    found = tool_calls.link(spark.createDataFrame(calls, CALLS), results, SCHEMAS).collect()
    by_id = {r["call_id"]: r for r in found if r["call_id"] and not r["status"].startswith("repeated")}
    assert len(found) == len(calls) + 2 + 1
    repeated = [(r["call_id"], r["turn"], r["status"]) for r in found if r["status"].startswith("repeated")]
    assert sorted(repeated) == [("a", 5, "repeated_result"), ("a", 9, "repeated_call")]
    assert [by_id[i]["depth"] for i in ("a", "b", "c", "lost", "x", "y", "z")] == [0, 1, 2, 0, None, None, None]
    assert all(by_id[f"chain{k}"]["depth"] == k for k in range(70))
    assert by_id["a"]["json"] == '{"arguments":{"n":1},"id":"a","name":"add","result":"first"}'
    assert [by_id[i]["status"] for i in ("a", "b", "other")] == ["linked", "no_result", "no_call"]
    assert all(by_id[i]["error"] == "depends on itself" and by_id[i]["json"] is None for i in "xyz")
    assert all(by_id[f"w{k}"]["error"] for k in range(len(broken))) and by_id["tool"]["error"] == "unknown tool"
    assert json.loads(by_id["b"]["json"])["result"] is None
    assert tool_calls.link(spark.createDataFrame([], CALLS), results.where(F.lit(False)), SCHEMAS).count() == 0


def test_call_ids_that_restart_in_each_conversation(spark):
    """Calls and results made up for the test; two calls and two results of conversation 2 are exact copies."""
    calls = [("call_0", None, c, 1, "add", f'{{"n":{c or 0}}}') for c in (1, 2, 2, 3, None)]
    calls += [("call_1", "call_0", c, 3, "add", f'{{"n":{c}}}') for c in (1, 2)] + [("call_0", "call_1", 1, 5, "add", '{"n":9}')]
    results = [("call_0", c, 2, f"r{c}") for c in (1, 2, 2, 4, None)]
    results = spark.createDataFrame(results, "call_id string, conv_id long, turn long, content string")
    found = tool_calls.link(spark.createDataFrame(calls, CALLS), results, SCHEMAS).collect()
    got = [(r["conv_id"] or 0, r["turn"], r["call_id"], r["status"], r["depth"], r["json"] and json.loads(r["json"])) for r in found]

    def written(call_id: str, n: int, result: str | None) -> dict:
        return {"arguments": {"n": n}, "id": call_id, "name": "add", "result": result}

    assert sorted(got, key=str) == [
        (0, 1, "call_0", "linked", 0, written("call_0", 0, "rNone")),
        (1, 1, "call_0", "linked", 0, written("call_0", 1, "r1")),
        (1, 3, "call_1", "no_result", 1, written("call_1", 1, None)),
        (1, 5, "call_0", "repeated_call", 2, written("call_0", 9, None)),
        (2, 1, "call_0", "linked", 0, written("call_0", 2, "r2")),
        (2, 1, "call_0", "repeated_call", 0, written("call_0", 2, None)),
        (2, 2, "call_0", "repeated_result", None, None),
        (2, 3, "call_1", "no_result", 1, written("call_1", 2, None)),
        (3, 1, "call_0", "no_result", 0, written("call_0", 3, None)),
        (4, 2, "call_0", "no_call", None, None),
    ]


@pytest.mark.parametrize(("value", "schema", "fits"), [
    (None, {"type": ["integer", "null"]}, True), ("1", {"type": ["integer", "null"]}, False), (2.0, {"type": "integer"}, True), (True, {"type": "integer"}, False),
    (True, {"enum": [1]}, False), (1.0, {"enum": [1]}, True), ([True], {"const": [1]}, False), ({"a": 1}, {"const": {"a": 1}}, True),
    (1, {"minimum": 5}, False), (5, {"minimum": 5, "exclusiveMaximum": 6}, True), (6, {"exclusiveMaximum": 6}, False), ("x", {"minimum": 5}, True),
    ("abc", {"maxLength": 2}, False), ("abc", {"pattern": "^b"}, False), ([1, 1.0], {"uniqueItems": True}, False), ([1], {"minItems": 2}, False),
    (0.3, {"multipleOf": 0.1}, True), (0.35, {"multipleOf": 0.1}, False),
    ({"a": 1, "b": "x"}, {"properties": {"a": {}}, "additionalProperties": {"type": "integer"}}, False), ({"b": 2}, {"additionalProperties": {"type": "integer"}}, True),
    ({"b": 2}, {"additionalProperties": False}, False), ({}, {"required": ["a"]}, False), ([1, "x"], {"items": {"type": "integer"}}, False),
    (3, {"anyOf": [{"type": "string"}, {"maximum": 2}]}, False), (3, {"allOf": [{"minimum": 2}, {"maximum": 2}]}, False), (3, {"title": "a number"}, True),
])
def test_values_against_schemas(value, schema, fits):
    tool_calls.check_schema(schema)
    assert (tool_calls.schema_error(value, schema) is None) == fits


@pytest.mark.parametrize("schema", [{"$ref": "#/x"}, {"type": "date"}, {"properties": {"a": {"format": "uri"}}}, {"items": {"oneOf": []}}])
def test_schemas_that_are_not_understood_are_refused(spark, schema):
    with pytest.raises(ValueError, match="tool"):
        tool_calls.link(spark.createDataFrame([], CALLS), spark.createDataFrame([], "call_id string, conv_id long, turn long, content string"), {"tool": schema})
