"""Ingest of shipped lines and syslog packets: validation, parsing, attribution, storage rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.text import first_present, strip_line
from logwarden.operators import parse as G

KNOWN_SOURCES = ("ssh", "web", "fim", "sonicwall", "wazuh", "windows", "syslog")
FILE_NAME_RE = r"^(.+)_([a-z]+)_(\d{14})\.log$"


def file_name_facts(file_name: Column) -> tuple[Column, Column, Column]:
    """(agent, source, stamp) encoded in ``{agent}_{source}_{yyyyMMddHHmmss}.log``; nulls otherwise."""
    m = file_name.rlike(FILE_NAME_RE)
    stamp = F.try_to_timestamp(F.concat(F.regexp_extract(file_name, FILE_NAME_RE, 3), F.lit("+0000")),
                               F.lit("yyyyMMddHHmmssZ"))
    ok = m & stamp.isNotNull()
    return (F.when(ok, F.regexp_extract(file_name, FILE_NAME_RE, 1)),
            F.when(ok, F.regexp_extract(file_name, FILE_NAME_RE, 2)),
            F.when(ok, stamp))


def dispatch(source: Column, value: Column) -> G.Parsed:
    """Parse each row with the grammar of its own (claimed) source."""
    line = F.col("_line")
    grammars = {s: G.PARSERS_BY_SOURCE[s](line) for s in KNOWN_SOURCES if s != "sonicwall"}
    grammars["sonicwall"] = G.firewall(line, guard=source == "sonicwall")

    def pick(name: str) -> Column:
        expr = None
        for s, p in grammars.items():
            cond = (source == s) & p.matched
            expr = F.when(cond, p.get(name)) if expr is None else expr.when(cond, p.get(name))
        return expr

    matched = F.lit(False)
    for s, p in grammars.items():
        matched = matched | ((source == s) & p.matched)
    raw = F.when(source.isin(*G.RAW_LINE_UNSTRIPPED), value).otherwise(line)
    stages = [{"_line": strip_line(value)}] + G.merge_stages(grammars.values())
    fields = {k: pick(k) for k in G.EVENT_FIELDS}
    parsed = G.Parsed(matched, fields, {k: pick(k) for k in G.META_FIELDS}, stages)
    parsed.fields["raw_line"] = raw
    return parsed


def classify_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Shipped lines with ``accepted``, ``parsed`` and parsed fields; registry facts joined.

    A line is accepted when its claimed source is a known source (exact text)
    and its agent is registered. The registry (one row per agent) is joined
    once; adaptive execution broadcasts it when small.
    """
    reg = registry.select("agent_id", F.col("hostname").alias("agent_hostname"),
                          F.col("environment").alias("agent_environment"),
                          F.lit(True).alias("_known"))
    joined = lines.join(reg, "agent_id", "left")
    accepted = F.col("log_source").isin(*KNOWN_SOURCES) & F.coalesce(F.col("_known"), F.lit(False))
    p = dispatch(F.col("log_source"), F.col("value"))
    joined = G.with_stages(joined, p)
    return joined.select(
        "file_name", "line_no", "agent_id", F.col("log_source").alias("claimed_source"), "shipped_at", "value",
        accepted.alias("accepted"), (accepted & p.matched).alias("parsed"),
        *[p.get(k).alias(k) for k in G.EVENT_FIELDS], p.fields["raw_line"].alias("raw_line"),
        G.meta_struct(p).alias("meta"), "agent_hostname", "agent_environment")


def shipped_events(classified: DataFrame) -> DataFrame:
    """Parsed, accepted lines as events tagged with the agent's facts."""
    return (classified.where("parsed")
            .withColumn("hostname", first_present(F.col("hostname"), F.col("agent_hostname")))
            .withColumn("environment", F.col("agent_environment")))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that became no event, as they came, with the first reason that holds."""
    reason = (F.when(~F.col("claimed_source").isin(*KNOWN_SOURCES), "unknown_source")
              .when(~F.col("accepted"), "unknown_agent").otherwise("unparsed"))
    return classified.where(~F.col("parsed")).select(
        "file_name", "line_no", "agent_id", F.col("claimed_source").alias("log_source"), "shipped_at", "value",
        reason.alias("reason"))


def ingest_counts(classified: DataFrame) -> DataFrame:
    """Per claimed (agent, source): received, rejected, parsed, unparsed lines and parse rate."""
    agg = classified.groupBy("agent_id", F.col("claimed_source").alias("log_source")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("parsed")).alias("parsed"),
        F.count_if(F.col("accepted") & ~F.col("parsed")).alias("unparsed"))
    accepted = F.col("parsed") + F.col("unparsed")
    return agg.withColumn("parse_rate", F.when(accepted > 0, F.round(F.col("parsed") * 100.0 / accepted, 1)))


def event_rows(events: DataFrame, *, event_id: Column, created_at: Column, agent_id: Column,
               parsed_at: Column | None = None, extra: tuple = ()) -> DataFrame:
    """Rows in the layout of the event table (metadata as JSON text; nulls omitted)."""
    return events.select(*extra,
        event_id.alias("event_id"), created_at.alias("created_at"), "log_time_text", "hostname",
        agent_id.alias("agent_id"), "log_source", "service", "event_type", "username", "source_ip",
        "source_port", "command", F.coalesce(F.to_json("meta"), F.lit("{}")).alias("metadata"),
        "raw_line", (parsed_at if parsed_at is not None else F.current_timestamp()).alias("parsed_at"),
        "environment")


def resolution_key(parsed_packets: DataFrame) -> Column:
    """'wazuh:<id>' for IDS-routed packets with a real agent number, else the sender address."""
    ids = F.when(F.col("log_source").isin("wazuh", "fim"), F.col("meta.wazuh_agent_id"))
    remote = ids.isNotNull() & (ids != "") & (ids != "000")
    return F.when(remote, F.concat(F.lit("wazuh:"), ids)).otherwise(F.col("sender_ip"))


def resolve_agents(parsed_packets: DataFrame, identities: DataFrame) -> DataFrame:
    """One identity per resolution key, fixed by the key's first packet (smallest seq).

    Configured identities win; otherwise ids are generated from the IDS agent
    number or the sender address. Keys are few compared with packets and each
    key is reduced with ``min_by`` before the identity join.
    """
    firsts = (parsed_packets.where("parsed")
              .withColumn("resolution_key", resolution_key(parsed_packets))
              .groupBy("resolution_key")
              .agg(F.min("seq").alias("first_seq"),
                   F.min_by(F.struct(F.col("hostname").alias("claimed"),
                                     F.col("meta.wazuh_agent_id").alias("ids"),
                                     F.col("meta.wazuh_agent_name").alias("ids_name"),
                                     F.col("sender_ip").alias("sender")), F.col("seq")).alias("f")))
    is_ids = F.col("resolution_key").startswith("wazuh:")
    ident = (identities.dropDuplicates(["kind", "match_key"])
             .select(F.concat(F.when(F.col("kind") == "ids_agent", F.lit("wazuh:")).otherwise(F.lit("")),
                              F.col("match_key")).alias("c_key"),
                     F.col("kind").alias("c_kind"), F.col("agent_id").alias("c_agent"),
                     F.col("hostname").alias("c_host"), F.col("os").alias("c_os")))
    ident = ident.where((F.col("c_kind") == "ids_agent") | (F.col("c_kind") == "syslog_client"))
    joined = firsts.join(ident, (F.col("resolution_key") == F.col("c_key"))
                         & (is_ids == (F.col("c_kind") == "ids_agent")), "left")
    ids_no = F.col("f.ids")
    sender = F.col("f.sender")
    agent_id = F.when(is_ids, first_present(F.col("c_agent"), F.concat(F.lit("agent-wazuh-"), ids_no))) \
        .otherwise(first_present(F.col("c_agent"),
                                 F.concat(F.lit("agent-syslog-"), F.translate(sender, ".", "-"))))
    hostname = F.when(is_ids, first_present(F.col("c_host"), F.col("f.ids_name"),
                                            F.concat(F.lit("wazuh-agent-"), ids_no))) \
        .otherwise(first_present(F.col("c_host"), F.col("f.claimed"), sender))
    return joined.select("resolution_key", agent_id.alias("agent_id"), hostname.alias("hostname"),
                         first_present(F.col("c_os"), F.lit("Unknown")).alias("os"),
                         F.lit("real_vm").alias("environment"), "first_seq")


def attribute_packets(parsed_packets: DataFrame, resolved: DataFrame) -> DataFrame:
    """Parsed packets with their agent; host name from the packet unless empty."""
    keyed = parsed_packets.where("parsed").withColumn("resolution_key", resolution_key(parsed_packets))
    res = resolved.select("resolution_key", F.col("agent_id"), F.col("hostname").alias("r_host"))
    return (keyed.join(res, "resolution_key", "left")
            .withColumn("hostname", first_present(F.col("hostname"), F.col("r_host")))
            .withColumn("environment", F.lit("real_vm"))
            .withColumn("meta", F.col("meta").withField("sender_ip", F.col("sender_ip")))
            .drop("r_host"))
