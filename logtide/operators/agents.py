"""User-agent classification by ordered regular-expression rules.

An ``agent_rules`` table holds, per dimension (``browser``, ``os``,
``mobile``), rules ``(priority, pattern, result)``; the matching rule with
the lowest priority wins, and with no match the browser and OS are 'Other'
and the agent is not mobile.  Patterns are Java regular expressions matched
anywhere in the agent.

The rule table is a small dimension, so it is read once (after a size
check) and compiled into one ``CASE WHEN agent RLIKE ...`` expression per
dimension.  The patterns are literals, so each task compiles them once and
the classification runs per row inside generated code, with no join and no
shuffle.  A rule table larger than ``max_rules`` is refused, since every agent
would have to be matched with every rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("browser", "os", "mobile")
OTHER = "Other"
DEFAULT_MAX_RULES = 2000

AGENT_COLUMNS = ("browser_family", "os_family", "mobile")


@dataclass(frozen=True)
class AgentRules:
    """``(pattern, result)`` rules per dimension in priority order."""

    ordered: dict[str, list[tuple[str, str]]]


def _dedupe(rules: DataFrame) -> DataFrame:
    # Rows equal in (dimension, priority) are copies of one rule.
    return rules.select("dimension", "priority", "pattern", "result").dropDuplicates(["dimension", "priority"])


def load_rules(rules: DataFrame, max_rules: int = DEFAULT_MAX_RULES) -> AgentRules:
    """Read the rule table; raises ``ValueError`` if it has more than ``max_rules`` rules."""
    head = _dedupe(rules).limit(max_rules + 1).collect()
    if len(head) > max_rules:
        raise ValueError(f"the agent rule table has more than {max_rules} rules; merge patterns or raise max_rules")
    ordered: dict[str, list[tuple[str, str]]] = {d: [] for d in DIMENSIONS}
    for r in sorted(head, key=lambda r: (r["dimension"], r["priority"])):
        if r["dimension"] in ordered:
            ordered[r["dimension"]].append((r["pattern"], r["result"]))
    return AgentRules(ordered=ordered)


def _first_match(agent: Column, rules: list[tuple[str, str]], default: Column) -> Column:
    if not rules:
        return default
    expr = None
    for pattern, result in rules:
        cond = F.coalesce(agent.rlike(pattern), F.lit(False))
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.otherwise(default)


def classify(agent: Column, rules: AgentRules) -> dict[str, Column]:
    """Column expressions for ``browser_family``, ``os_family`` and ``mobile`` of ``agent``."""
    o = rules.ordered
    browser = _first_match(agent, o["browser"], F.lit(OTHER))
    os_family = _first_match(agent, o["os"], F.lit(OTHER))
    mobile = _first_match(agent, o["mobile"], F.lit("false")) == F.lit("true")
    return {"browser_family": browser, "os_family": os_family, "mobile": mobile}


def classify_agents(agents: DataFrame, rules: AgentRules, agent_col: str = "agent") -> DataFrame:
    """Classify a table of distinct agents; returns ``agent_col`` and the three results."""
    return with_agent_details(agents.select(agent_col), rules, agent_col)


def with_agent_details(rows: DataFrame, rules: AgentRules, agent_col: str = "user_agent") -> DataFrame:
    """Add the three agent results to every row, as a narrow projection."""
    return rows.withColumns(classify(F.col(agent_col), rules))


def refresh_agent_details(events: DataFrame, rules: AgentRules) -> DataFrame:
    """Stored events with the agent results of the current rules; ``changed`` marks those that differ from before.

    Events without an agent text keep what was stored.
    """
    known = F.col("agent").isNotNull()
    new = {name: F.when(known, c).otherwise(F.col(name)) for name, c in classify(F.col("agent"), rules).items()}
    refreshed = events.withColumns({f"new_{name}": c for name, c in new.items()})
    same = [F.col(f"new_{name}").eqNullSafe(F.col(name)) for name in AGENT_COLUMNS]
    return refreshed.select(
        *[F.col(f"new_{c}").alias(c) if c in AGENT_COLUMNS else F.col(c) for c in events.columns],
        (~(same[0] & same[1] & same[2])).alias("changed"),
    )


def enrich_user_agent(valid: DataFrame, rules: AgentRules) -> DataFrame:
    """One row per distinct agent of valid lines with its browser, OS and mobile flag.

    De-duplicating first means each agent is matched once; the partial
    aggregation before the shuffle collapses hot agents per task.
    """
    distinct = valid.select(F.col("user_agent")).distinct()
    return classify_agents(distinct, rules, agent_col="user_agent")
