"""Turn repair, manifest and fingerprints against plain versions. All turns, texts and rows are made up for the tests."""

import heapq
import random
from hashlib import sha256

import numpy as np
import pytest

from hostwatch.llm import fingerprints as P
from hostwatch.llm import manifest as M
from hostwatch.llm import turn_repair as R


def cheapest_edits(turns):
    """Search of all edits by cost, then audit."""
    seen, heap = set(), [(0, "", 0, "start")]
    while True:
        cost, audit, at, before = heapq.heappop(heap)
        if at == len(turns) and before in ("start", "a"):
            return cost, audit
        if (at, before) in seen:
            continue
        seen.add((at, before))
        expected = "a" if before == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, expected))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, before))
            if turn != "-":
                kept = turn.lower() == expected
                heapq.heappush(heap, (cost + turn.isupper() + 2 * (not kept), audit + "RK"[kept], at + 1, expected))
                if turn.lower() == "s" and before == "start":
                    heapq.heappush(heap, (cost + turn.isupper(), audit + "K", at + 1, "s"))


def test_alignments_are_the_cheapest_with_the_least_audit():
    rng = random.Random(5)
    for k in range(1500):
        size = rng.choice([0, 1, 2, 3, 5, 8, 12]) if k % 30 else rng.choice([15, 16, 17, 33, 70])
        turns = "".join(rng.choice("suaSUA-o" if k % 2 else "uauaua-U") for _ in range(size))
        assert R.align(turns) == cheapest_edits(turns), turns


TURNS = "conv_id bigint, turn int, role string, text string, audit string, place int"


def test_conversations_are_audited_and_mended(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes. "), (1, 5, "assistant", "cut off"),
            (2, 3, "user", " \n"), (2, None, "user", None), (3, 7, None, "Who?"), (3, 8, "tool", "Me."), (None, 1, "user", "a."), (None, 2, "assistant", "b."),
            (4, 1, "assistant", "Well!")]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS).repartition(4)
    audits = R.audit_conversations(turns)
    found = {row[0]: tuple(row[1:]) for row in audits.collect()}
    assert found == {1: (2, 0, 1, 1, 2, 3 + 3, "KKDKD"), 2: (0, 2, 0, 0, 1, 6, "DD"), 3: (0, 0, 0, 0, 1, 4, "RR"), None: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 0, 0, 0, 2, "IK")}
    mended = {}
    for row in sorted(R.repaired_turns(turns, audits).collect(), key=lambda row: row.place):
        mended.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert mended[1] == ["system:Be kind.", "user:Hi?", "assistant:Yes. "] and mended[4] == ["user:", "assistant:Well!"] and mended[3] == ["user:Who?", "assistant:Me."]
    digests = dict(R.repaired_digests(turns, audits).collect())
    assert digests == {key: sha256("\n".join(mended.get(key, [])).encode()).hexdigest() for key in found}


def test_no_turns(spark):
    turns = spark.createDataFrame([], TURNS)
    audits = R.audit_conversations(turns)
    assert audits.count() == R.repaired_digests(turns, audits).count() == 0


def plain_paths(nodes):
    """The root of a list of digests and, per node, the siblings on the way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            first = k // 16 * 16
            path.append(("".join(nodes[first:k]), "".join(nodes[k + 1:first + 16])))
        nodes, at = [M.digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)], [k // 16 for k in at]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    """A group larger than a block, more groups than a block holds, groups and ids without a name, repeated rows."""
    rng = random.Random(7)
    rows = [("big", k) for k in range(4500)] + [(f"s{k}", 1) for k in range(4200)] + [("é", k) for k in range(17)] + [(None, 3), (None, None), ("s1", 1)]
    rows = [(group, key, M.digest(f"{group}:{key}"), M.digest("new") if key == 1 else None) for group, key in rows]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "source string, id bigint, leaf string, changed string").selectExpr("*", "1 as tree", "2 as place")
    found = M.manifest(frame, "source", "id").collect()
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, (row[0] or "").encode(), row[1] is not None, row[1] or 0, row[2])):
        groups.setdefault(row[0], []).append(row)
    trees = {group: plain_paths([row[2] for row in own]) for group, own in groups.items()}
    root, upper = plain_paths([top for top, _ in trees.values()])
    want = []
    for (group, own), above in zip(groups.items(), upper):
        for (_, key, leaf, changed), path in zip(own, trees[group][1]):
            nodes = [changed or leaf]
            for left, right in path + above:
                nodes.append(M.digest(left + nodes[-1] + right))
            proof = M.digest("".join(left + right for left, right in path + above))
            want.append((group, key, leaf, changed, trees[group][0], root, proof, nodes))
    assert sorted(map(str, (tuple(row) for row in found))) == sorted(map(str, want))
    assert all((row.nodes[-1] == root) == (row.changed is None) for row in found)


def test_row_digests_and_an_empty_manifest(spark):
    row = spark.createDataFrame([(12, None, "é")], "a int, b string, c string").select(M.row_digest(["a", "b", "c"])).first()
    assert row[0] == sha256("2:12-2:é".encode()).hexdigest()
    assert M.manifest(spark.createDataFrame([], "source string, id bigint, leaf string, changed string"), "source", "id").count() == 0


def test_fingerprints_ignore_order_and_follow_edits():
    rng = random.Random(2)
    paragraphs = [" ".join(f"w{rng.randrange(999)}" for _ in range(8)) + "." for _ in range(60)]
    shuffled = rng.sample(paragraphs, 60)
    whole = P.fingerprint("\n".join(paragraphs))
    assert whole == P.fingerprint("\n".join(shuffled)) and whole != P.fingerprint("\n".join(paragraphs + paragraphs[:1]))
    old, new = [p.encode() for p in paragraphs], [b"new one.", b"", b"another. And more"]
    assert P.changed(whole, old[:20], new) == P.paragraph_sum(old[20:] + new)
    assert P.changed(P.changed(whole, [], new), new, []) == whole
    assert P.revised("a.\nb.\nb.", "b.\nc.") == P.fingerprint("c.\nb.")
    half = P.fingerprint("\n".join(paragraphs[:30] + [f"other {k}." for k in range(30)]))
    assert P.likeness(whole, half) == pytest.approx(0.5, abs=0.2) and P.likeness(whole, P.fingerprint("x. y. z.")) < 0.3
    assert P.likeness(P.fingerprint(""), P.fingerprint("")) == 1 and P.likeness(P.fingerprint(""), whole) == 0
    many = P.paragraph_sum([b"same."] * 70_000)  # sums wrap around, and differ all the same
    assert many != P.paragraph_sum([b"same."] * (70_000 - 65_536)) and np.isfinite(P.likeness(many, whole))


def test_compared_texts_keep_their_rows(spark):
    rows = [(1, "a. b.", "b. a.", "a. b.", 5), (1, "a. b.", "b. a.", "a. b.", 5), (None, None, "", "x", None), (2, "long. " * 50_000, "long.", None, 1)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, revision string, other string, exact int")
    found = P.compare_texts(frame).collect()
    assert sorted(str((r.doc_id, r.text, r.exact)) for r in found) == sorted(str((row[0], row[1], row[4])) for row in rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].near_revision == by_id[1].near_other == 1 and by_id[1].fingerprint != by_id[1].revision_fingerprint
    assert by_id[None].fingerprint == by_id[None].revision_fingerprint and by_id[None].near_revision == 1
    assert P.compare_texts(frame.limit(0)).count() == 0
