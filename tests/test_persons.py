"""Person jobs against the Python model of the person rules."""

import re

import pytest

from tests import models as m
from tests.compare import assert_same_rows, spark_rows
from tickflow.plans import persons, streams

FIELDS = ("full_name", "gender", "location", "city", "country", "postcode", "latitude", "longitude", "email")


def decoded(d):
    out = []
    for r in m.distinct_records(d, "person_messages").itertuples():
        is_obj, f = m.decode_person(r.value)
        out.append((r, is_obj, f))
    return out


def latest(d):
    best = {}
    for r, is_obj, f in decoded(d):
        if not is_obj or f["full_name"] is None:
            continue
        key = (r.timestamp, r.partition, r.offset)
        name = f["full_name"]
        if name not in best or key > best[name][0]:
            best[name] = (key, f, r.partition, r.offset)
    return best


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latest_person_per_name(spark, request, which):
    d = request.getfixturevalue(which)
    expected = [(*(f[k] for k in FIELDS), p, o) for _, f, p, o in latest(d).values()]
    assert_same_rows(spark_rows(persons.latest_person_per_name(spark, d)), expected)


def merged(d):
    store = m.load(d, "person_store")
    table = {}
    for r in store.itertuples():
        table[r.full_name] = tuple(None if (isinstance(v, float) and v != v) else v for v in (getattr(r, k) for k in FIELDS))
    for name, (_, f, _, _) in latest(d).items():
        table[name] = tuple(f[k] for k in FIELDS)
    return list(table.values())


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_person_topic_upsert(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(spark_rows(streams.person_topic_upsert(spark, d)), merged(d))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_person_country_counts(spark, request, which):
    d = request.getfixturevalue(which)
    acc = {}
    for row in merged(d):
        c = acc.setdefault(row[4], [0, 0])
        c[0] += 1
        c[1] += row[8] is not None
    assert_same_rows(spark_rows(persons.person_country_counts(spark, d)), [(k, *v) for k, v in acc.items()])


EMAIL = re.compile(r"^[^@\s]+@[^@\s]*\.[^@\s]*\Z")


def problems(is_obj, f):
    if not is_obj:
        return ["not_object"]
    out = []
    if f["full_name"] is None:
        out.append("no_name")
    if any(f[k] is None for k in FIELDS[1:]):
        out.append("null_field")
    if any(f[k] is not None and len(f[k]) > 255 for k in m.PERSON_TEXT):
        out.append("too_long")
    if f["email"] is not None and not EMAIL.match(f["email"]):
        out.append("bad_email")
    lat, lon = f["latitude"], f["longitude"]
    if lat is not None and not (-90 <= lat <= 90):
        out.append("bad_latitude")
    if lon is not None and not (-180 <= lon <= 180):
        out.append("bad_longitude")
    return sorted(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_person_field_validation(spark, request, which):
    d = request.getfixturevalue(which)
    expected = []
    for r, is_obj, f in decoded(d):
        p = problems(is_obj, f)
        expected.append((r.partition, r.offset, f["full_name"], not p, p))
    assert_same_rows(spark_rows(persons.person_field_validation(spark, d)), expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_person_name_variants(spark, request, which):
    d = request.getfixturevalue(which)
    names = {f["full_name"] for _, ok, f in decoded(d) if ok and f["full_name"] is not None}
    names |= set(m.load(d, "person_store").full_name.dropna())
    groups = {}
    for n in names:
        groups.setdefault(m.fold(n), set()).add(n)
    expected = [(k, sorted(v), len(v)) for k, v in groups.items() if len(v) >= 2]
    assert_same_rows(spark_rows(persons.person_name_variants(spark, d)), expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_persons_per_country(spark, request, which):
    d = request.getfixturevalue(which)
    per = {}
    for _, ok, f in decoded(d):
        if ok and f["full_name"] is not None:
            per.setdefault(f["country"], set()).add(f["full_name"])
    got = dict(spark_rows(persons.approx_distinct_persons_per_country(spark, d)))
    assert set(got) == set(per)
    for k, v in per.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_person_relational_append(spark, request, which):
    d = request.getfixturevalue(which)
    expected = []
    for _, ok, f in decoded(d):
        if ok and all(f[k] is not None for k in FIELDS) and all(len(f[k]) <= 255 for k in m.PERSON_TEXT):
            expected.append(tuple(f[k] for k in FIELDS))
    got = spark_rows(streams.person_relational_append(spark, d))
    assert len({r[0] for r in got}) == len(got)
    assert_same_rows([r[1:] for r in got], expected)


def test_person_upsert_replay_gives_same_table(spark, sf0001):
    """A batch run again after a crash (written, not committed) leaves the merged table unchanged."""
    import glob
    import os

    from tickflow import tables
    from tickflow.sources.files import read_landed
    from tickflow.sources.topic import read_topic
    from tickflow.streaming import persons as upsert
    from tickflow.streaming.runner import await_completion

    ws = streams.Workspace.new(spark, "person-replay-test")
    log, quarantine = ws.table("updates"), ws.table("quarantine")
    upsert.create_person_tables(spark, log, quarantine)
    ckpt = ws.checkpoint("upsert")

    def run():
        records = read_topic(spark, "person_profiles", landed_dir=sf0001, landed_name="person_messages")
        await_completion(upsert.start_person_upsert(records, log, quarantine, ckpt))
        merged = upsert.merged_person_table(read_landed(spark, sf0001, "person_store"), tables.scan_table(spark, log))
        return sorted(spark_rows(merged), key=repr)

    first = run()
    commits = os.path.join(ckpt.replace("file:", ""), "commits")
    removed = glob.glob(os.path.join(commits, "0")) + glob.glob(os.path.join(commits, ".0.crc"))
    assert removed, "batch 0 was committed"
    for f in removed:
        os.remove(f)
    assert run() == first
    assert_same_rows(first, merged(sf0001))
