"""A plain-Python reading of the raw-zone format, character by character.

It is deliberately naive (whole files in memory) and serves only as the
brute-force answer the Spark parser is checked against.
"""

from __future__ import annotations

BOM = "﻿"


def _read_record(lines: list[str], k: int):
    """Fields of the record starting at line index k, and the index of its last line.

    Fields are (text, quoted) pairs; None instead of fields when a quote never closes.
    """
    fields, cur = [], []
    in_quote, at_start, quoted = False, True, False
    j = k
    while True:
        line = lines[j]
        p = 0
        while p < len(line):
            ch = line[p]
            if in_quote:
                if ch == "\\" and p + 1 < len(line) and line[p + 1] == '"':
                    cur.append('"')
                    p += 2
                    continue
                if ch == '"':
                    in_quote = False
                    p += 1
                    continue
                cur.append(ch)
                p += 1
                continue
            if at_start and ch == '"':
                in_quote, quoted, at_start = True, True, False
                p += 1
                continue
            at_start = False
            if ch == ",":
                fields.append("".join(cur))
                cur, at_start, quoted = [], True, False
                p += 1
                continue
            cur.append(ch)
            p += 1
        if in_quote:
            if j + 1 < len(lines):
                cur.append("\n")
                j += 1
                continue
            return None, j
        fields.append("".join(cur))
        return fields, j


def parse_file(raw_lines: list[str]):
    """(header, good, bad) of one file given as its lines without LF.

    good: list of (line_no, values); bad: list of (line_no, fields, expected, text).
    """
    if not raw_lines:
        return [], [], []
    clean = [ln[:-1] if ln.endswith("\r") else ln for ln in raw_lines]
    if clean[0].startswith(BOM):
        clean[0] = clean[0][len(BOM):]
    header_fields, last = _read_record(clean, 0)
    header = [f if f != "" else None for f in (header_fields or [])]
    good, bad = [], []
    k = last + 1
    while k < len(clean):
        if clean[k] == "":
            k += 1
            continue
        fields, last = _read_record(clean, k)
        text = "\n".join(raw_lines[k : last + 1])
        if fields is None:
            bad.append((k + 1, None, len(header), text))
        else:
            values = [f if f != "" else None for f in fields]
            if len(values) == len(header):
                good.append((k + 1, values))
            else:
                bad.append((k + 1, len(values), len(header), text))
        k = last + 1
    return header, good, bad


def header_drift(files: dict[str, list[str]]) -> set[tuple]:
    """Files whose header differs from their folder's most common one, as plain tuples.

    Ties between equally common headers go to the header of the file whose path
    sorts first; a tuple is (file_path, folder, header, folder_header, missing,
    extra, files_with_folder_header, folder_files).
    """
    folders: dict[str, dict[str, list]] = {}
    for path, lines in files.items():
        folder = path.rsplit("/", 1)[0] if "/" in path else ""
        header, _, _ = parse_file(lines)
        folders.setdefault(folder, {})[path] = header
    out = set()
    for folder, headers in folders.items():
        groups: dict[tuple, list[str]] = {}
        for path, header in headers.items():
            groups.setdefault(tuple(header), []).append(path)
        common = min(groups, key=lambda h: (-len(groups[h]), min(groups[h])))
        for path, header in headers.items():
            if tuple(header) == common:
                continue
            missing = tuple(dict.fromkeys(c for c in common if c not in header))
            extra = tuple(dict.fromkeys(c for c in header if c not in common))
            out.add((path, folder, tuple(header), common, missing, extra, len(groups[common]), len(headers)))
    return out
