"""User-agent labelling as ordered text rules.

Each label is a SQL ``CASE WHEN`` chain of text tests evaluated in the JVM,
so classification pipelines with the rest of the projection and needs no
shuffle.  The first matching rule wins; rule order matters where one agent
carries another's token (Maxthon and Opera also say ``Chrome``; Chrome also
says ``Safari``).  An empty or missing agent is
``('unknown', 'Unknown', 'Unknown', 'Unknown')``.

Rules look for plain texts, which costs far less than a regular expression.  The
few that need one try it only on agents with a word that it cannot match without.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_TYPE = "unknown"
UNKNOWN = "Unknown"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def has(*texts: str) -> str:
    """SQL test of the agent ``{ua}``: it holds one of ``texts``, in this case."""
    return " OR ".join(f"contains({{ua}}, {_lit(t)})" for t in texts)


def matches(pattern: str, *words: str) -> str:
    """SQL test of the agent ``{ua}``, in lower case ``{lower}``: ``pattern`` is found; every match holds one of ``words``."""
    possible = " OR ".join(f"contains({{lower}}, {_lit(w)})" for w in words)
    return f"({possible}) AND {{ua}} RLIKE {_lit(pattern)}"


ROBOT = matches(r"(?i)bot\b|crawler|spider|slurp", "bot", "crawler", "spider", "slurp")
TOOL = matches(r"(?i)^(curl|wget|python-requests|java)/", "curl/", "wget/", "python-requests/", "java/")
APPLICATION = matches(r"(?i)^dalvik/", "dalvik/")

# (test, label) pairs per attribute, first match wins.
AGENT_TYPE_RULES = [
    (ROBOT, "Robot"),
    (TOOL, "Downloading tool"),
    (APPLICATION, "Application"),
    (matches(r"(?i)mobile|android|iphone|ipad|blackberry|opera mini",
             "mobile", "android", "iphone", "ipad", "blackberry", "opera mini"), "Browser (mobile)"),
    (matches(r"(?i)^(mozilla|opera)/", "mozilla/", "opera/"), "Browser"),
]

FAMILY_RULES = [
    (ROBOT, "Robot/Spider"),
    (TOOL, "Downloading tool"),
    (APPLICATION, "Apps"),
    (has("Maxthon"), "Maxthon"),
    (has("Opera", "OPR/"), "Opera"),
    (has("Chrome/", "CriOS/"), "Chrome"),
    (has("MSIE ", "Trident/"), "Internet Explorer"),
    (has("Firefox/"), "Firefox"),
    (has("BlackBerry"), "BlackBerry"),
    (matches(r"Android.*Version/", "android"), "Android Browser"),
    (has("Safari/"), "Safari"),
]

OS_RULES = [
    (has("Windows NT 6.3"), "Windows 8.1"),
    (has("Windows NT 6.2"), "Windows 8"),
    (has("Windows NT 6.1"), "Windows 7"),
    (has("Windows NT 6.0"), "Windows Vista"),
    (has("Windows NT 5.1", "Windows NT 5.2"), "Windows XP"),
    (has("Windows"), "Windows"),
    (has("iPhone"), "iOS (iPhone)"),
    (has("iPad"), "iOS (iPad)"),
    (has("Android 4"), "Android 4.x"),
    (has("Android"), "Android"),
    (has("Mac OS X"), "Mac OS X"),
    (has("BlackBerry"), "BlackBerry OS"),
    (has("Ubuntu"), "Ubuntu"),
    (has("Linux"), "Linux"),
]

DEVICE_RULES = [
    (ROBOT, UNKNOWN),
    (has("iPad", "Nexus 7", "Nexus 10", "Tablet"), "Tablet"),
    (has("iPhone", "BlackBerry", "Mobile", "Android"), "Mobile"),
    (has("Windows", "Macintosh", "X11", "Linux"), "Computer"),
]


def _chain_sql(ua: str, lower: str, rules, default: str) -> str:
    whens = " ".join(f"WHEN {test.format(ua=ua, lower=lower)} THEN '{label}'" for test, label in rules)
    return f"CASE {whens} ELSE '{default}' END"


def classify_user_agent_sql(ua: str, lower: str) -> str:
    """SQL text of ``struct<ua_type, ua_family, os_name, device>`` for an agent, also given in lower case."""
    blank = f"{ua} IS NULL OR {ua} = '' OR {ua} = '-'"
    unknown = (f"named_struct('ua_type', '{UNKNOWN_TYPE}', 'ua_family', '{UNKNOWN}', "
               f"'os_name', '{UNKNOWN}', 'device', '{UNKNOWN}')")
    known = (f"named_struct('ua_type', {_chain_sql(ua, lower, AGENT_TYPE_RULES, UNKNOWN_TYPE)}, "
             f"'ua_family', {_chain_sql(ua, lower, FAMILY_RULES, UNKNOWN)}, "
             f"'os_name', {_chain_sql(ua, lower, OS_RULES, UNKNOWN)}, "
             f"'device', {_chain_sql(ua, lower, DEVICE_RULES, UNKNOWN)})")
    return f"CASE WHEN {blank} THEN {unknown} ELSE {known} END"


def classify_user_agent(column: str) -> Column:
    """``struct<ua_type, ua_family, os_name, device>`` of a named agent column."""
    return F.expr(classify_user_agent_sql(f"`{column}`", f"lower(`{column}`)"))


def with_agent_labels(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` with :func:`classify_user_agent` of ``column`` as the column ``name``.

    The agent is put in lower case once: Catalyst does not inline what a generator gives.
    """
    lowered = rows.select("*", F.expr(f"inline(array(named_struct('_agent', lower(`{column}`))))"))
    return lowered.withColumn(name, F.expr(classify_user_agent_sql(f"`{column}`", "_agent"))).drop("_agent")
