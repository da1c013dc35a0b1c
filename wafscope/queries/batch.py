"""Batch queries over an export folder: each takes ``(spark, folder)``.

``folder`` holds the four exports as Parquet tables (see
:mod:`wafscope.sources.exports`).  Every function returns a lazy DataFrame;
nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafscope.functions import SEVERITY_LEVELS
from wafscope.operators import (clients, counts, events, history, networks, period, policy, ranking, sketches,
                                timeline, trends)
from wafscope.session import staged
from wafscope.sources.exports import read_events, read_export, read_meta, read_protectors, read_rules

# ---------------------------------------------------------------- validation


def malformed_event_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows whose time text would stop the report, listed for repair."""
    return events.malformed_timestamps(read_events(spark, folder))


def unknown_severity_events(spark: SparkSession, folder: str) -> DataFrame:
    """Severity texts outside the four levels, with their row counts."""
    return counts.unknown_severities(read_events(spark, folder))


def orphan_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules whose module has no protector row."""
    return policy.orphan_rules(read_protectors(spark, folder), read_rules(spark, folder))


def duplicate_protector_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Modules listed more than once, with the flag that finally applies."""
    return policy.duplicate_protector_keys(read_protectors(spark, folder))


def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of event rows equal in every field but the export position."""
    return counts.duplicate_event_rows(read_events(spark, folder))


def blank_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing client fields in the event export."""
    return counts.blank_field_counts(read_events(spark, folder))


def events_outside_period(spark: SparkSession, folder: str) -> DataFrame:
    """Events before, inside and after the report period."""
    return timeline.events_outside_period(read_events(spark, folder), read_meta(spark, folder))

# ------------------------------------------------------------------- events


def events_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its instant parsed and blank text normalised."""
    return events.typed_events(read_events(spark, folder))


def event_ts_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The instant of every event."""
    return events.event_instants(read_events(spark, folder))


def event_epoch_micros(spark: SparkSession, folder: str) -> DataFrame:
    """Event instants as microseconds since the epoch."""
    return events.event_epoch_micros(read_events(spark, folder))


def event_local_time(spark: SparkSession, folder: str,
                     display_zone: str = events.DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """Wall-clock time of every event in the display zone."""
    return events.event_local_time(read_events(spark, folder), display_zone)


def severity_filter(spark: SparkSession, folder: str, level: str = "high") -> DataFrame:
    """Events of one severity level, exact match."""
    return events.severity_filter(read_events(spark, folder), level)


def nonblank_country_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that carry a client country."""
    return events.nonblank_events(read_events(spark, folder), "country")


def nonblank_browser_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that carry a client browser."""
    return events.nonblank_events(read_events(spark, folder), "browser")

# ------------------------------------------------------------------- counters


def severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events at each of the four severity levels."""
    return counts.severity_counts(read_events(spark, folder))


def country_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per client country and severity level."""
    return counts.country_severity_counts(read_events(spark, folder))


def type_severity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (attack type, severity) pairs with first position and size."""
    return counts.type_severity_pairs(read_events(spark, folder))


def attack_type_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The one severity the report shows for each attack type."""
    return counts.attack_type_severity(read_events(spark, folder))


def attack_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events of every attack type."""
    return ranking.attack_type_counts(read_events(spark, folder))


def client_ip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events from every client address ('' included)."""
    return counts.value_counts(read_events(spark, folder), "client_ip", "ip")


def country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events from every non-blank client country."""
    return counts.value_counts(read_events(spark, folder), "country", "cn", drop_blank=True)


def browser_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events from every non-blank client browser (column ``ua``)."""
    return counts.value_counts(read_events(spark, folder), "browser", "ua", drop_blank=True)


def user_agent_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Events per attack type and full user-agent string."""
    return counts.user_agent_stats(read_events(spark, folder))

# ------------------------------------------------------------------- rankings


def attack_type_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All attack types ranked by events."""
    return ranking.attack_type_ranking(read_events(spark, folder))


def attack_type_remainder(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the Others bar."""
    return ranking.attack_type_remainder(read_events(spark, folder))


def attacks_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Ten leading attack types with severity labels, plus Others."""
    return ranking.attacks_by_type(read_events(spark, folder))


def top_attacker_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Ten client addresses with most events, with shares of the ten."""
    ips = counts.value_counts(read_events(spark, folder), "client_ip", "ip")
    return ranking.top_k_with_share(ips, "ip")


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Ten client countries with most events, with shares of the ten."""
    cns = counts.value_counts(read_events(spark, folder), "country", "cn", drop_blank=True)
    return ranking.top_k_with_share(cns, "cn")


def top_browsers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten client browsers with most events, with shares of the ten."""
    uas = counts.value_counts(read_events(spark, folder), "browser", "ua", drop_blank=True)
    return ranking.top_k_with_share(uas, "ua")


def top_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Ten full user-agent strings with most events, with shares; blank agents left out."""
    agents = counts.value_counts(read_events(spark, folder), "user_agent", "user_agent",
                                 drop_blank=True)
    return ranking.top_k_with_share(agents, "user_agent")


def attack_type_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Events per attack type and non-blank client country: which attacks come from where."""
    return (read_events(spark, folder).where(~events.is_blank("country"))
            .groupBy("attack_type", F.col("country").alias("cn"))
            .agg(F.count(F.lit(1)).alias(ranking.COUNT)))


def top_ips_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Per severity level, the ten client addresses with most events, with shares."""
    raw = read_events(spark, folder).where(F.col("severity").isin(*SEVERITY_LEVELS))
    pairs = raw.groupBy("severity", F.col("client_ip").alias("ip")).agg(
        F.count(F.lit(1)).alias(ranking.COUNT))
    top = ranking.top_k_per_group(pairs, ["severity"], "ip")
    return ranking.with_group_share(top, ["severity"]).select(
        "severity", "rank", "ip", ranking.COUNT, "share")


def top_ips_per_attack_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per attack type, the ten client addresses that sent it most."""
    pairs = read_events(spark, folder).groupBy(
        "attack_type", F.col("client_ip").alias("ip")).agg(F.count(F.lit(1)).alias(ranking.COUNT))
    return ranking.top_k_per_group(pairs, ["attack_type"], "ip").select(
        "attack_type", "rank", "ip", ranking.COUNT)


def approx_top_attacker_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ten leading client addresses, in bounded memory per task."""
    return sketches.approx_top_k(read_events(spark, folder), ["client_ip"], k=10,
                                 error=0.0005).select(
        "rank", F.col("client_ip").alias("ip"), "est_events")


def approx_user_agent_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate (attack type, user agent) pairs holding at least 1 % of events."""
    raw = read_events(spark, folder).select(
        "attack_type", F.coalesce(F.col("user_agent"), F.lit("")).alias("user_agent"))
    return sketches.heavy_hitters(raw, ["attack_type", "user_agent"], support=0.01,
                                  error=0.0005)

# ------------------------------------------------------------------- timeline


def bin_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of timeline bins from the period length."""
    return period.bin_count(read_meta(spark, folder))


def attack_time_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width bins spanning all event instants."""
    return timeline.attack_time_bins(read_events(spark, folder), read_meta(spark, folder))


def event_bin_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The timeline bin of every event."""
    return timeline.event_bin_assignment(read_events(spark, folder), read_meta(spark, folder))


def attack_dynamics(spark: SparkSession, folder: str) -> DataFrame:
    """Events per bin for each severity level, zero-filled."""
    return timeline.attack_dynamics(read_events(spark, folder), read_meta(spark, folder))


def attack_type_dynamics(spark: SparkSession, folder: str) -> DataFrame:
    """Events per bin for each of the ten leading attack types."""
    return timeline.attack_type_dynamics(read_events(spark, folder), read_meta(spark, folder))


def bin_labels(spark: SparkSession, folder: str,
               display_zone: str = events.DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """Bin start and end as wall-clock times in the display zone."""
    return timeline.bin_labels(read_events(spark, folder), read_meta(spark, folder),
                               display_zone)

def hourly_severity_profile(spark: SparkSession, folder: str,
                            display_zone: str = events.DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """Events per hour of day in the display zone and severity level: the attack rhythm."""
    return timeline.hourly_severity_profile(read_events(spark, folder), display_zone)


def new_attackers(spark: SparkSession, folder: str) -> DataFrame:
    """Client addresses of the current export, first seen or known from earlier ones."""
    return history.new_attackers(read_events(spark, folder), read_export(spark, folder, "waf_events_past"))


def attack_history(spark: SparkSession, folder: str,
                   display_zone: str = events.DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """Events per day and severity over all exports, repeated ones counted once."""
    return history.attack_history(read_events(spark, folder),
                                  read_export(spark, folder, "waf_events_past"), display_zone)


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Events per severity, type, address, country and browser against the preceding export."""
    return history.report_changes(read_events(spark, folder), read_export(spark, folder, "waf_events_past"))


def attack_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's events joined into runs without a pause of over 30 minutes."""
    return clients.attack_sessions(read_events(spark, folder))


def client_peak_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Most events of each client within any minute, to set the limit of a rate-limiting module."""
    return clients.client_peak_rates(read_events(spark, folder))


# ------------------------------------------------------------------- meta


def meta_first_row(spark: SparkSession, folder: str) -> DataFrame:
    """The meta row the report uses."""
    return period.meta_first_row(read_meta(spark, folder))


def meta_period_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every meta row's period as instants, local dates and days."""
    return period.meta_period_parse(read_meta(spark, folder))


def report_header(spark: SparkSession, folder: str) -> DataFrame:
    """Application name and formatted report period."""
    return period.report_header(read_meta(spark, folder))

# ------------------------------------------------------------------- policy


def protector_status(spark: SparkSession, folder: str) -> DataFrame:
    """On/off flag of every protection module."""
    return policy.protector_status(read_protectors(spark, folder))


def enabled_protectors(spark: SparkSession, folder: str) -> DataFrame:
    """Protector rows switched on."""
    return policy.enabled_protectors(read_protectors(spark, folder))


def enabled_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule rows switched on."""
    return policy.enabled_rules(read_rules(spark, folder))


def active_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Enabled rules of enabled modules, with mode labels."""
    return policy.active_rules(read_protectors(spark, folder), read_rules(spark, folder))


def protector_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Modules with flags and their active rule lists."""
    return policy.protector_rules(read_protectors(spark, folder), read_rules(spark, folder))


def protector_context_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The report's per-module entries."""
    return policy.protector_context_keys(read_protectors(spark, folder),
                                         read_rules(spark, folder))


def protector_key_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and normalised module keys of both exports."""
    return policy.protector_key_normalise(read_protectors(spark, folder),
                                          read_rules(spark, folder))


def enabled_flag_parse(spark: SparkSession, folder: str) -> DataFrame:
    """How every flag text is read."""
    return policy.enabled_flag_parse(read_protectors(spark, folder), read_rules(spark, folder))


def rule_mode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule mode with its label and number of rules."""
    return policy.rule_mode_labels(read_rules(spark, folder))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "SEVERITY_LEVELS", "iso_instant_strict", "counts",
    "events", "period", "policy", "ranking", "sketches", "timeline", "read_events",
    "read_meta", "read_protectors", "read_rules", "annotations"}]


def attack_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Usual sequences of attack types within a client's session, to see what attackers try next."""
    return clients.attack_chains(read_events(spark, folder))


def attack_rate_shifts(spark: SparkSession, folder: str,
                       display_zone: str = events.DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """Days on which the rate of an attack type changed, to tell attack waves from chance."""
    return trends.attack_rate_shifts(read_events(spark, folder), display_zone)


def distinct_attackers(spark: SparkSession, folder: str,
                       display_zone: str = events.DEFAULT_DISPLAY_ZONE) -> DataFrame:
    """Clients of each attack type per day and over a report period, from stored sketches of every export."""
    exports = {"current": read_events(spark, folder), "past": read_export(spark, folder, "waf_events_past")}
    stored = [staged(trends.daily_client_sketches(rows, display_zone), f"clients-{name}")
              for name, rows in exports.items()]
    days = period.report_params(read_meta(spark, folder)).first()["range_days"]
    return trends.distinct_attackers(trends.merged_sketches(*stored), days)


def attacking_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Networks that send most attacks, each at the prefix length that explains them, for a block list."""
    return networks.attacking_networks(read_events(spark, folder))


def escalating_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients that went from probing to a severe attack within an hour, with their earliest such attack."""
    found = clients.first_escalations(clients.attack_steps(read_events(spark, folder)))
    return found.select("ip", "probe_ts", "attack_ts", "attack_type")
