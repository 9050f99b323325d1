"""SQL (DuckDB dialect) stating what each report returns, used to test the Spark jobs.

Files may refer to ``job_master`` and ``company_master`` as if they were
tables; ``expected_sql`` prepends their definitions as common table
expressions, so every returned statement runs over the input tables alone.
"""

from __future__ import annotations

import re
from importlib import resources

_SHARED = ("job_master", "company_master")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    body = _text(name).strip()
    ctes = []
    for shared in _SHARED:
        if name != shared and re.search(rf"\b(FROM|JOIN)\s+{shared}\b", body):
            ctes.append(f"{shared} AS (\n{_text(shared).strip()}\n)")
    if not ctes:
        return body
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    head = body.split(None, 2)
    if head[0].upper() == "WITH" and head[1].upper() == "RECURSIVE":
        return "WITH RECURSIVE " + ",\n".join(ctes) + ",\n" + head[2]
    if head[0].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body
