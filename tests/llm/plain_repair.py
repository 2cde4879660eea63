"""Pure-Python reference implementation of conversation repair that tries every edit at every position."""

import hashlib
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

from tastegrid.llm.repair_tables import EditCosts


def find_violations(rows):
    violations = []
    for index, (role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace or (role, text) in rows[:index]:
            violations.append("duplicate" if non_whitespace else "blank")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return violations


def find_min_cost_repair(rows, costs):
    """Return the cost, edit script and repaired rows of the minimum-cost repair.

    The search state keeps only the trailing role initials that determine which role may come next.
    """
    violations = find_violations(rows)

    @cache
    def search(index, initials, insert_count):
        initials = re.sub("^s?ua(?=u)", "", initials)
        if not re.fullmatch("s?(ua?)?", initials):
            return float("inf"), "", ()
        is_complete = index == len(rows) and re.fullmatch("(s?ua)?", initials)
        candidates = [(0 if is_complete else float("inf"), "", ())]
        edits = [
            (costs.insert, "I", [(role, "")])
            for role in ("user", "assistant")
            if insert_count < 3
        ]
        if index < len(rows):
            edits.append((costs.delete, "D", []))
            if violations[index] in (None, "truncated"):
                penalty = costs.truncated if violations[index] else 0
                edits += [
                    (penalty + costs.rerole, "R", [(role, rows[index][1])])
                    for role in ("user", "assistant")
                ]
                edits.append((penalty, "K", [rows[index]]))
        for cost, op, emitted_rows in edits:
            next_initials = initials + "".join(
                role[:1] or "?" for role, _ in emitted_rows
            )
            rest = (
                search(index, next_initials, insert_count + 1)
                if op == "I"
                else search(index + 1, next_initials, 0)
            )
            candidates.append((cost + rest[0], op + rest[1], (*emitted_rows, *rest[2])))
        return min(candidates)

    return search(0, "", 0)


def repair_all(turns, costs=EditCosts(), expected=()):
    """Repair every conversation and return the report rows and the repaired turns."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected})
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    report, repaired_turns = [], []
    for conv_id, conv_turns in conversations.items():
        rows, turn_numbers = [row[2:] for row in sorted(conv_turns)], {
            row[1] for row in conv_turns if row[0]
        }
        cost, edit_script, repaired_rows = find_min_cost_repair(rows, costs)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violation_counts = map(
            find_violations(rows).count, ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        )
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_rows)).encode()
        ).hexdigest()
        report.append(
            (
                conv_id,
                gaps,
                *violation_counts,
                invalid_transitions,
                cost,
                edit_script,
                digest,
            )
        )
        repaired_turns += [
            (conv_id, turn, *row) for turn, row in enumerate(repaired_rows)
        ]
    return report, repaired_turns
