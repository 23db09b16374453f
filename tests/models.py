"""One-call-at-a-time Python models of the enroll procedure and the student change feed.

They replay requests or changes in order over plain Python data, the way the
stored procedures would, and serve as brute-force references for the batch
jobs.
"""

from __future__ import annotations

import re

GRADES = {"A", "A-", "B+", "B", "B-", "C+", "C", "C-", "D+", "D", "F", "I", "W"}
EMAIL = re.compile(r"@.*\.", re.S)


def enroll_model(requests, students, offerings, enrollments):
    """requests: (seq, student, offering); offerings: {id: capacity}; enrollments: (id, student, offering)."""
    students = {s for s in students if s is not None}
    pairs = {(s, o) for _, s, o in enrollments}
    seats = {}
    for eid, _, o in set(enrollments):
        seats.setdefault(o, set()).add(eid)
    taken = {o: len(ids) for o, ids in seats.items()}
    out = {}
    for seq, s, o in sorted(requests, key=lambda r: r[0]):
        if s is None or s not in students:
            out[seq] = "Error: Student does not exist"
        elif o is None or o not in offerings:
            out[seq] = "Error: Course offering does not exist"
        elif (s, o) in pairs:
            out[seq] = "Error: Student already enrolled in this course"
        elif offerings[o] is not None and taken.get(o, 0) >= offerings[o]:
            out[seq] = "Error: Course has reached maximum capacity"
        else:
            out[seq] = "Success: Student enrolled successfully"
            pairs.add((s, o))
            taken[o] = taken.get(o, 0) + 1
    return out


def email_bad(email):
    return email is not None and not EMAIL.search(email)


FIELDS = ["first_name", "last_name", "dept_id", "email", "phone", "address"]


def change_model(students, changes):
    """students: {id: dict}; changes: list of dicts with change_seq, student_id and FIELDS.

    Returns (final rows, per-change (seq, known, accepted, email_after), versions).
    """
    rows = {sid: dict(r) for sid, r in students.items()}
    known0 = set(rows)
    log = []
    versions = {sid: [(dict(r), None)] for sid, r in rows.items()}
    for ch in sorted(changes, key=lambda c: c["change_seq"]):
        sid = ch["student_id"]
        if sid in rows:
            cand = dict(rows[sid])
            for f in FIELDS:
                if ch[f] is not None:
                    cand[f] = ch[f]
            ok = not email_bad(cand["email"])
            if ok:
                rows[sid] = cand
                versions.setdefault(sid, []).append((dict(cand), ch["changed_at"]))
            log.append((ch["change_seq"], sid in known0, ok, cand["email"]))
        else:
            complete = all(ch[f] is not None for f in ["first_name", "last_name", "dept_id", "email"])
            ok = complete and not email_bad(ch["email"])
            if ok:
                rows[sid] = {f: ch[f] for f in FIELDS} | {"dob": None, "enrollment_date": None}
                versions[sid] = [(dict(rows[sid]), ch["changed_at"])]
            log.append((ch["change_seq"], False, ok, ch["email"]))
    return rows, log, versions
