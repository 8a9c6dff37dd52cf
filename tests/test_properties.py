import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright import VersionedTable
from tablewright.operators.merge import WhenMatchedDelete, WhenMatchedUpdate, WhenNotMatchedInsert

SCHEMA = "id BIGINT, v STRING"
keys = st.one_of(st.none(), st.integers(0, 5))
rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", None])), min_size=0, max_size=6)
ops = st.lists(st.one_of(
    st.tuples(st.just("append"), rows),
    st.tuples(st.just("delete"), st.integers(0, 5)),
    st.tuples(st.just("update"), st.integers(0, 5)),
    st.tuples(st.just("merge"), rows),
), min_size=1, max_size=4)


def model_merge(state, source):
    latest = {}
    for k, v in source:
        if k is not None:
            latest[k] = v
    out = []
    for k, v in state:
        if k is not None and k in latest:
            if latest[k] is None:
                continue  # first clause: delete when the source value is NULL
            out.append((k, latest[k]))
        else:
            out.append((k, v))
    present = {k for k, _ in state if k is not None}
    out += [(k, v) for k, v in latest.items() if k not in present]
    out += [(k, v) for k, v in source if k is None]
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start=rows, changes=ops)
def test_random_changes_match_a_model(spark, start, changes):
    t = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="tw-prop-"), "t"))
    t.create(SCHEMA, spark.createDataFrame(start, SCHEMA))
    states = [list(start)]
    for op, arg in changes:
        state = list(states[-1])
        if op == "append":
            t.append(spark.createDataFrame(arg, SCHEMA))
            state += arg
        elif op == "delete":
            t.delete(f"id = {arg}")
            state = [r for r in state if r[0] != arg]
        elif op == "update":
            t.update({"v": "concat(coalesce(v, ''), '!')"}, f"id = {arg}")
            state = [(k, (v or "") + "!") if k == arg else (k, v) for k, v in state]
        else:
            dedup = {}
            for k, v in arg:
                if k is not None:
                    dedup[k] = v
            source = [(k, v) for k, v in dedup.items()] + [r for r in arg if r[0] is None]
            t.merge(spark.createDataFrame(source, SCHEMA), ["id"],
                    [WhenMatchedDelete("s.v IS NULL"), WhenMatchedUpdate({"v": "s.v"}), WhenNotMatchedInsert(all=True)])
            state = model_merge(state, source)
        states.append(state)
    for version, expected in enumerate(states):
        assert Counter(tuple(r) for r in t.read(version).collect()) == Counter(expected)
    want = Counter()
    for row, n in (Counter(states[-1]) - Counter(states[0])).items():
        want[("added", *row)] += n
    for row, n in (Counter(states[0]) - Counter(states[-1])).items():
        want[("removed", *row)] += n
    assert Counter(tuple(r) for r in t.diff(0, len(states) - 1).collect()) == want
