"""Reference implementation of conversation repair, without the edit lattice or auction algorithm."""

import hashlib
import re
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"


def find_violations(rows):
    """Return the first violation for each (turn, role, text) row, or None if the row is valid."""
    violations, seen = [], set()
    for _, role, text in rows:
        if not text.strip(WHITESPACE):
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(
                None if text.strip(WHITESPACE)[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return violations


def find_min_cost_repair(rows, violations):
    """Return the minimum (cost, audit, lines), tracking the best edit path per valid prefix of role initials."""

    def relax(paths, prefix, candidate):
        if re.fullmatch("s?(ua)*u?", prefix):
            paths[prefix] = min(candidate, paths.get(prefix, candidate))

    def add_insertions(paths):
        for _ in range(2):
            for prefix, (cost, audit, lines) in list(paths.items()):
                for role in ("user", "assistant"):
                    relax(
                        paths,
                        prefix + role[0],
                        (cost + 5, audit + "I", (*lines, f"{role}:")),
                    )
        return paths

    paths = {"": (0, "", ())}
    for (_, role, text), violation in zip(rows, violations, strict=True):
        previous_paths, paths, penalty = (
            add_insertions(paths),
            {},
            5 * (violation == "truncated"),
        )
        for prefix, (cost, audit, lines) in previous_paths.items():
            relax(paths, prefix, (cost + 2, audit + "D", lines))
            options = (
                ()
                if violation in ("blank", "duplicate")
                else (("K", role), ("R", "user"), ("R", "assistant"))
            )
            for edit, new_role in options:
                candidate = (
                    cost + penalty + (edit == "R"),
                    audit + edit,
                    (*lines, f"{new_role}:{text}"),
                )
                relax(paths, prefix + (new_role or "?")[0], candidate)
    return min(
        path
        for prefix, path in add_insertions(paths).items()
        if re.fullmatch("(s?(ua)+)?", prefix)
    )


def build_report(rows):
    """Return the report values, excluding the id, for one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    violations = find_violations(rows)
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, lines = find_min_cost_repair(rows, violations)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
