"""Brute-force reference implementations of the zipped text and CSV queries."""

from __future__ import annotations

import csv
import datetime as dt
import re

from tests.brute_force import group_by, lower, table
from tests.brute_force.archives import files, members, valid_members

COLUMNS = (
    "transaction_id",
    "card_id",
    "transaction_amount",
    "transaction_date",
    "merchant",
    "status",
)


def lines(content: bytes, keep_endings: bool = False) -> list[str | None]:
    """Split an archive member into decoded lines, with None for each line that is not valid UTF-8."""
    decoded = []
    for raw in re.findall(rb"[^\n]*\n|[^\n]+", content):
        try:
            decoded.append(
                (raw if keep_endings else re.sub(rb"\r?\n", b"", raw)).decode()
            )
        except UnicodeDecodeError:
            decoded.append(None)
    return decoded


def text_members(data_dir, suffix=""):
    for file in files(data_dir, "text_archives"):
        yield from (
            (file, member)
            for member in valid_members(file.content)
            if lower(member.name).endswith(suffix)
        )


def zip_text_scan(data_dir, keep_endings=False):
    for file, member in text_members(data_dir):
        for line_no, text in enumerate(lines(member.content, keep_endings), 1):
            if text is not None:
                yield file.path, member.entry_no, member.name, line_no, text


def zip_line_format(data_dir):
    return [
        (f"{path}, {member} {text}",)
        for path, _, member, _, text in zip_text_scan(data_dir)
    ]


def sink_text(data_dir):
    return [
        (part,) for (line,) in zip_line_format(data_dir) for part in line.split("\n")
    ]


def _parse_event(line: str | None) -> tuple | None:
    try:
        timestamp, level, node, message = (line or "").split(" ", 3)
        logged_at = dt.datetime.strptime(timestamp, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None
    return (
        (logged_at, level, node, message)
        if level and node and logged_at.isoformat() + "Z" == timestamp
        else None
    )


def parse_logs(data_dir) -> tuple[list, list]:
    events, unparsed_lines = [], []
    for file, member in text_members(data_dir, ".log"):
        detail = None
        for line_no, line in enumerate(
            lines(member.content.removeprefix("\ufeff".encode())), 1
        ):
            if event := _parse_event(line):
                events.append(
                    (file.path, member.entry_no, line_no, *event, detail := [])
                )
            elif detail is not None and line and line.startswith("\t"):
                detail.append(line[1:])
            else:
                detail = None
                unparsed_lines += [(file.path, member.entry_no, line_no)] * (line != "")
    return [
        (*event, "\n".join(detail) if detail else None) for *event, detail in events
    ], unparsed_lines


def zip_logs_to_table(data_dir):
    return parse_logs(data_dir)[0]


def scan_tolerant(data_dir):
    for file in files(data_dir, "text_archives"):
        entries, valid_entries = members(file.content), valid_members(file.content)
        texts = [text for member in valid_entries for text in lines(member.content)]
        n_members = len(entries or [])
        n_bad_lines = texts.count(None)
        yield file.path, entries is not None, n_members, n_members - len(
            valid_entries
        ), len(texts) - n_bad_lines, n_bad_lines


def zip_text_search(data_dir):
    for file, member in text_members(data_dir):
        texts = [None, *lines(member.content), None]
        for line_no, text in enumerate(texts):
            if text and ("timeout" in lower(text) or "failed" in lower(text)):
                yield file.path, member.entry_no, member.name, line_no, text, texts[
                    line_no - 1
                ], texts[line_no + 1]


def fields(line: str | None) -> list[str] | None:
    if not line:
        return None
    # Mask CRs, which the csv module treats as line terminators. Lines never contain an LF or this placeholder.
    placeholder = "\ud800"
    try:
        return [
            field.replace(placeholder, "\r")
            for field in next(
                csv.reader([line.replace("\r", placeholder)], strict=True)
            )
        ]
    except csv.Error:
        return None


def header(member) -> list[str] | None:
    first_line = next(iter(lines(member.content)), None)
    names = fields(first_line and first_line.removeprefix("\ufeff"))
    return names and [lower(name.strip(" ")) for name in names]


def records(data_dir):
    for file, member in text_members(data_dir, ".csv"):
        names = header(member)
        for line_no, line in enumerate(lines(member.content)[1:] if names else [], 2):
            values = fields(line)
            if values and len(values) == len(names):
                projected = [
                    values[names.index(column)] or None if column in names else None
                    for column in COLUMNS
                ]
                yield file.modification_time, file.path, member.entry_no, line_no, *projected


def zip_csv_records(data_dir):
    return [record[1:] for record in records(data_dir)]


def sink_csv(data_dir):
    return [record[4:] for record in records(data_dir)]


def zip_csv_header_drift(data_dir):
    headers = [
        (header(member), file) for file, member in text_members(data_dir, ".csv")
    ]
    for layout, group in group_by(
        headers, lambda entry: entry[0] and ",".join(entry[0])
    ).items():
        names, archives = set(group[0][0] or []), [file for _, file in group]
        drift = (
            [
                ",".join(sorted(set(COLUMNS) - names)),
                ",".join(sorted(names - set(COLUMNS))),
            ]
            if names
            else [None] * 2
        )
        yield layout, len(group), len({file.path for file in archives}), min(
            f.modification_time for f in archives
        ), *drift


def zip_csv_upsert(data_dir):
    latest_by_id = {
        record[4]: record[4:]
        for record in sorted(records(data_dir))
        if record[4] is not None
    }
    target_rows = table(data_dir, "card_transactions")
    existing_ids = {row.transaction_id for row in target_rows}
    yield from (
        (*values, "updated" if key in existing_ids else "inserted")
        for key, values in latest_by_id.items()
    )
    yield from (
        (*vars(row).values(), "kept")
        for row in target_rows
        if row.transaction_id not in latest_by_id
    )


def transactions_csv_round_trip(data_dir):
    return [
        tuple(value or None for value in vars(row).values())
        for row in table(data_dir, "card_transactions")
    ]
