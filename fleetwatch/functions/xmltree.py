"""Small ElementTree helpers for XML shapes a fixed schema cannot describe: deadlock graphs,
blocked-process reports and showplan trees of any depth. They run inside vectorized
(pandas) UDFs on executors, one document at a time, and never fetch external entities."""

from __future__ import annotations

import xml.etree.ElementTree as ET


def local(tag: str) -> str:
    """Element name without its namespace."""
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def parse(text):
    """Parse a document; None when it is not well-formed (or declares a DTD)."""
    if text is None or "<!DOCTYPE" in text or "<!ENTITY" in text:
        return None
    try:
        return ET.fromstring(text)
    except ET.ParseError:
        return None


def child(el, name):
    for c in el:
        if local(c.tag) == name:
            return c
    return None


def data_value(event, name):
    """The ``value`` element of the first ``data`` child named ``name`` of an event."""
    for c in event:
        if local(c.tag) == "data" and c.get("name") == name:
            return child(c, "value")
    return None


def deadlock_fields(doc: str):
    """(victim_process_id, process_count, database_object, graph) of a deadlock event, or None."""
    root = parse(doc)
    if root is None:
        return None
    value = data_value(root, "xml_report")
    dl = child(value, "deadlock") if value is not None else None
    if dl is None:
        return (None, None, None, None)
    victims = child(dl, "victim-list")
    first = child(victims, "victimProcess") if victims is not None else None
    plist = child(dl, "process-list")
    count = sum(1 for c in plist if local(c.tag) == "process") if plist is not None else 0
    rlist = child(dl, "resource-list")
    obj = None
    if rlist is not None:
        for c in rlist:
            if c.get("objectname") is not None:
                obj = c.get("objectname")
                break
    graph = ET.tostring(dl, encoding="unicode")
    return (first.get("id") if first is not None else None, count, obj, graph)


def blocking_edge(doc: str):
    """(monitor_loop, blocked_spid, blocking_spid) of a blocked-process report, or None."""
    root = parse(doc)
    if root is None:
        return None
    value = data_value(root, "blocked_process")
    rep = child(value, "blocked-process-report") if value is not None else None
    if rep is None:
        return None

    def spid(section):
        s = child(rep, section)
        p = child(s, "process") if s is not None else None
        v = p.get("spid") if p is not None else None
        return int(v) if v is not None and v.strip().lstrip("-").isdigit() else None

    loop = rep.get("monitorLoop")
    loop = int(loop) if loop is not None and loop.strip().isdigit() else None
    return (loop, spid("blocked-process"), spid("blocking-process"))


def blocked_process_fields(doc: str):
    """Fields of a blocked-process report, or None when the document does not parse:
    (monitor_loop, blocked_spid, blocking_spid, wait_resource, wait_time_ms, lock_mode,
    blocked_statement, blocking_statement, blocking_status)."""
    root = parse(doc)
    if root is None:
        return None
    value = data_value(root, "blocked_process")
    rep = child(value, "blocked-process-report") if value is not None else None
    if rep is None:
        return None

    def proc(section):
        s = child(rep, section)
        return child(s, "process") if s is not None else None

    def as_int(v):
        return int(v) if v is not None and v.strip().lstrip("-").isdigit() else None

    def text(p, name):
        c = child(p, name) if p is not None else None
        return c.text if c is not None else None

    blocked, blocking = proc("blocked-process"), proc("blocking-process")

    def get(p, a):
        return p.get(a) if p is not None else None

    return (as_int(rep.get("monitorLoop")), as_int(get(blocked, "spid")), as_int(get(blocking, "spid")),
            get(blocked, "waitresource"), as_int(get(blocked, "waittime")), get(blocked, "lockMode"),
            text(blocked, "inputbuf"), text(blocking, "inputbuf"), get(blocking, "status"))
