"""A row-at-a-time model of change batches, the brute-force check for the distributed engine in tests.

It applies changes one by one in position order to plain Python sets and
dicts, exactly as the outcome rules read, so the distributed engine can be
compared with it on any small input.
"""

from __future__ import annotations

import re

UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
PARENT = {"family": None, "genus": "family", "species": "genus"}
CHILD = {"family": "genus", "genus": "species", "species": None}


def canon(value):
    """Valid canonical id or None."""
    if value is None:
        return None
    t = value.strip(" ").lower()
    if t.startswith("urn:uuid:"):
        t = t[len("urn:uuid:"):]
    if t.startswith("{"):
        t = t[1:]
    if t.endswith("}"):
        t = t[:-1]
    if re.fullmatch(r"[0-9a-f]{32}", t):
        t = f"{t[:8]}-{t[8:12]}-{t[12:16]}-{t[16:20]}-{t[20:]}"
    return t if UUID.fullmatch(t) else None


class Model:
    def __init__(self, families, genera, species, specimens=(), records=()):
        self.exists = {"family": set(), "genus": set(), "species": set()}
        # parents[rank][key] = list of canonical parent ids of the key's rows
        self.parents = {"genus": {}, "species": {}}
        # references from rows that no change can touch (no valid id), per parent rank
        self.fixed_refs = {"family": {}, "genus": {}, "species": {}}
        for r in families:
            k = canon(r["id"])
            if k:
                self.exists["family"].add(k)
        for rank, rows, col in (("genus", genera, "family_id"), ("species", species, "genus_id")):
            for r in rows:
                k, p = canon(r["id"]), canon(r[col])
                if k:
                    self.exists[rank].add(k)
                    self.parents[rank].setdefault(k, []).append(p)
                elif p:
                    refs = self.fixed_refs[PARENT[rank]]
                    refs[p] = refs.get(p, 0) + 1
        for rows in (specimens, records):
            for r in rows:
                p = canon(r["species_id"])
                if p:
                    self.fixed_refs["species"][p] = self.fixed_refs["species"].get(p, 0) + 1

    def has_children(self, rank, key):
        if self.fixed_refs[rank].get(key):
            return True
        child = CHILD[rank]
        if child is None:
            return False
        return any(key in ps for k, ps in self.parents[child].items() if k in self.exists[child])

    def apply(self, c):
        rank, op = c["rank"], c["op"]
        key = canon(c["id"])
        has_parent = rank != "family"
        parent = canon(c["parent_id"]) if has_parent else None
        if op == "delete":
            if key is None:
                return "invalid_id"
            if key not in self.exists[rank]:
                return "not_found"
            if self.has_children(rank, key):
                return "has_children"
            self.exists[rank].discard(key)
            if rank in self.parents:
                self.parents[rank].pop(key, None)
            return "deleted"
        if c["id"] is None or c["name"] is None or (has_parent and c["parent_id"] is None):
            return "missing_required"
        if key is None or (has_parent and parent is None):
            return "invalid_id"
        parent_ok = (not has_parent) or parent in self.exists[PARENT[rank]]
        if op == "insert":
            if not parent_ok:
                return "missing_parent"
            if key in self.exists[rank]:
                return "duplicate_id"
            self.exists[rank].add(key)
            if has_parent:
                self.parents[rank][key] = [parent]
            return "inserted"
        if key not in self.exists[rank]:
            return "not_found"
        if not parent_ok:
            return "missing_parent"
        if has_parent:
            self.parents[rank][key] = [parent] * max(1, len(self.parents[rank].get(key, [])))
        return "updated"


def run(changes, families, genera, species, specimens=(), records=(), order=None):
    """Outcome per seq for the changes taken in ``order`` (default: seq)."""
    model = Model(families, genera, species, specimens, records)
    ordered = sorted(changes, key=order or (lambda c: c["seq"]))
    return {c["seq"]: model.apply(c) for c in ordered}
