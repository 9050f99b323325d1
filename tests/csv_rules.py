"""A plain-Python reading of the snapshot CSV rules, used as the brute-force check of the loader."""

from __future__ import annotations

from jobsight.schemas import NA_TOKENS


def records(text: str) -> list[tuple[str, bool]]:
    """(raw text without line end, ended with a line break) for every record, header included."""
    out, i, start, quoted, n = [], 0, 0, False, len(text)
    while i < n:
        ch = text[i]
        if quoted:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    i += 2
                    continue
                quoted = False
        elif ch == '"':
            quoted = True
        elif ch == "\n":
            end = i - 1 if i > start and text[i - 1] == "\r" else i
            out.append((text[start:end], True))
            start = i + 1
        i += 1
    if start < n:
        out.append((text[start:], False))
    return out


def fields(raw: str) -> list[str]:
    parts, cur, quoted, i = [], [], False, 0
    while i < len(raw):
        ch = raw[i]
        if quoted:
            if ch == '"':
                if i + 1 < len(raw) and raw[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    parts.append("".join(cur))
    return parts


def load(files) -> tuple[list[tuple], list[tuple]]:
    """(loaded rows as 11 fields + stamp, quarantined (file_name, raw)) for (file_name, content) pairs."""
    rows, bad = [], []
    for name, content in files:
        stamp = name[len("data_"):-len(".csv")] if name.startswith("data_") else name
        for raw, ended in records(content)[1:]:
            f = fields(raw)
            if ended and len(f) == 11:
                rows.append(tuple(None if v in NA_TOKENS else v for v in f) + (stamp,))
            else:
                bad.append((name, raw))
    return rows, bad
