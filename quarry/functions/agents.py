"""User-agent classification as ordered substring rules, evaluated in the JVM.

Each rule list is data: ``(label, substrings)`` pairs tried in order, first
match wins. One renderer turns a list into a DataFrame column (a ``CASE``
chain inside whole-stage code generation), another into SQL text for a
session function, so batch jobs and SQL users share one definition. Order
matters: bots before browsers, Opera and Edge before Chrome, Chrome before
Safari, Windows Phone before Windows and Android, Android before Linux, iOS
before Mac.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Rules = Sequence[tuple[str, Sequence[str]]]

# Browser class: Internet Explorer markers, then Firefox; everything else OTHER.
BROWSER_CLASS_RULES: Rules = (
    ("IE", ("MSIE", "Trident/", "IEMobile")),
    ("FIREFOX", ("Firefox/",)),
)

# Operating-system class: Windows (phones included), Android, Apple devices.
OS_CLASS_RULES: Rules = (
    ("windows", ("Windows",)),
    ("android", ("Android",)),
    ("apple", ("iPhone", "iPad", "iPod", "Macintosh", "Mac OS X")),
)

# Our own parse of an agent into four fields. Robots are matched case-blind on
# the lower-cased agent; the other lists are case-sensitive substrings.
ROBOT_MARKERS = ("bot", "crawler", "spider", "slurp")

BROWSER_TYPE_RULES: Rules = (
    ("Mobile Browser", ("Mobile", "IEMobile", "Opera Mini", "iPhone", "iPod", "Android")),
)

BROWSER_FAMILY_RULES: Rules = (
    ("Opera", ("Opera", "OPR/")),
    ("Edge", ("Edge/", "Edg/")),
    ("IE", ("MSIE", "Trident/", "IEMobile")),
    ("Firefox", ("Firefox/",)),
    ("Chrome", ("Chrome/", "CriOS/")),
    ("Safari", ("Safari/",)),
    ("Mozilla", ("Mozilla/",)),
)

OS_GROUP_RULES: Rules = (
    ("Windows Phone", ("Windows Phone",)),
    ("Windows", ("Windows",)),
    ("Android", ("Android",)),
    ("iOS", ("iPhone", "iPad", "iPod")),
    ("Mac OS X", ("Macintosh", "Mac OS X")),
    ("Linux", ("Linux", "X11")),
)

DEVICE_TYPE_RULES: Rules = (
    ("Tablet", ("iPad", "Tablet")),
    ("Mobile", ("Mobile", "iPhone", "iPod", "Android", "Windows Phone", "IEMobile")),
)


def rules_column(agent: Column, rules: Rules, default: str, null_label: str | None = None,
                 robot_label: str | None = None) -> Column:
    """First matching label of ``rules`` for ``agent``, else ``default``."""
    chain = None
    if null_label is not None:
        chain = F.when(agent.isNull(), F.lit(null_label))
    if robot_label is not None:
        lowered = F.lower(agent)
        cond = None
        for m in ROBOT_MARKERS:
            c = lowered.contains(m)
            cond = c if cond is None else cond | c
        chain = F.when(cond, F.lit(robot_label)) if chain is None else chain.when(cond, F.lit(robot_label))
    for label, needles in rules:
        cond = None
        for n in needles:
            c = agent.contains(n)
            cond = c if cond is None else cond | c
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain.otherwise(F.lit(default))


def rules_sql(arg: str, rules: Rules, default: str, null_label: str | None = None,
              robot_label: str | None = None) -> str:
    """The same rule list as SQL text over the argument ``arg``."""
    parts = ["CASE"]
    if null_label is not None:
        parts.append(f"WHEN {arg} IS NULL THEN '{null_label}'")
    if robot_label is not None:
        cond = " OR ".join(f"instr(lower({arg}), '{m}') > 0" for m in ROBOT_MARKERS)
        parts.append(f"WHEN {cond} THEN '{robot_label}'")
    for label, needles in rules:
        cond = " OR ".join(f"instr({arg}, '{n}') > 0" for n in needles)
        parts.append(f"WHEN {cond} THEN '{label}'")
    parts.append(f"ELSE '{default}' END")
    return " ".join(parts)


def browser_class(agent: Column) -> Column:
    """IE, FIREFOX or OTHER (also for a missing agent)."""
    return rules_column(agent, BROWSER_CLASS_RULES, "OTHER", null_label="OTHER")


def os_class(agent: Column) -> Column:
    """windows, android, apple or other (also for empty or missing agents)."""
    return rules_column(agent, OS_CLASS_RULES, "other", null_label="other")


AGENT_FIELDS = ("ua_type", "ua_family", "os_group", "device_type")


def parse_agent(agent: Column) -> Column:
    """Struct of browser type, browser family, OS group and device type; NULL gives '-'."""
    return F.struct(
        rules_column(agent, BROWSER_TYPE_RULES, "Browser", "-", "Robot").alias("ua_type"),
        rules_column(agent, BROWSER_FAMILY_RULES, "Other", "-", "Robot").alias("ua_family"),
        rules_column(agent, OS_GROUP_RULES, "Other", "-").alias("os_group"),
        rules_column(agent, DEVICE_TYPE_RULES, "Computer", "-", "Robot").alias("device_type"))


def register_agent_functions(spark: SparkSession) -> None:
    """Session SQL functions: ``parse_agent(ua)``, ``browser_class(ua)``, ``os_class(ua)``."""
    struct_sql = ("named_struct("
                  f"'ua_type', {rules_sql('ua', BROWSER_TYPE_RULES, 'Browser', '-', 'Robot')}, "
                  f"'ua_family', {rules_sql('ua', BROWSER_FAMILY_RULES, 'Other', '-', 'Robot')}, "
                  f"'os_group', {rules_sql('ua', OS_GROUP_RULES, 'Other', '-')}, "
                  f"'device_type', {rules_sql('ua', DEVICE_TYPE_RULES, 'Computer', '-', 'Robot')})")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION parse_agent(ua STRING) "
              "RETURNS STRUCT<ua_type: STRING, ua_family: STRING, os_group: STRING, device_type: STRING> "
              f"RETURN {struct_sql}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION browser_class(ua STRING) RETURNS STRING "
              f"RETURN {rules_sql('ua', BROWSER_CLASS_RULES, 'OTHER', 'OTHER')}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION os_class(ua STRING) RETURNS STRING "
              f"RETURN {rules_sql('ua', OS_CLASS_RULES, 'other', 'other')}")
