"""Default parameters of the detection rules.

Rules read a plain dict; callers override any entry (``merged_params``).
Pattern matching is a case-insensitive substring test unless stated.
"""

from __future__ import annotations

import copy

DEFAULT_RULE_PARAMS: dict = {
    # Failed SSH logins per source address: alert at 5, CRITICAL from 20.
    "ssh_brute_force": {"threshold": 5, "critical": 20},
    # Distinct user names tried from one address.
    "password_spraying": {"distinct_users": 5},
    # Dangerous sudo command fragments, reported in this order.
    "suspicious_sudo": {"patterns": [
        "/etc/shadow", "/etc/passwd", "chmod 777", "/tmp/", ">& /dev/tcp", "wget http",
        "curl http", "python3 -c", "pty.spawn", "base64 -d", "nc -e", "bash -i",
    ]},
    # sudo commands that create accounts or grant admin groups.
    "account_creation_sudo": {"patterns": [
        "useradd", "adduser", "usermod -ag sudo", "usermod -ag wheel", "usermod -ag admin",
    ]},
    # Payload fragments searched in the lower-cased, percent-decoded request path.
    "web_attack": {"patterns": [
        "union select", "' or '1'='1", "<script", "../../", "etc/passwd", "drop table",
        "; exec", "onerror=",
    ]},
    # Distinct paths or 404 answers per client; HIGH from 1.5 x distinct_paths.
    "web_recon": {"distinct_paths": 10, "not_found": 8, "high_factor": 1.5},
    # Critical file globs (case-sensitive, '*' also crosses '/').
    "critical_files": {"globs": [
        "/etc/passwd", "/etc/shadow", "/etc/ssh/sshd_config", "/root/.ssh/authorized_keys",
        "/home/*/.ssh/authorized_keys", "/usr/bin/*",
    ]},
    # Firewall denials per source address.
    "firewall_denials": {"threshold": 5, "critical": 20},
    # Host-IDS rule level grading.
    "ids_promotion": {"high_level": 8, "critical_level": 12},
    # Windows logon failures per address-or-user key.
    "windows_brute_force": {"threshold": 5, "critical": 20},
}


def merged_params(overrides: dict | None = None) -> dict:
    """Defaults with ``overrides`` applied per rule and per key."""
    params = copy.deepcopy(DEFAULT_RULE_PARAMS)
    for rule, values in (overrides or {}).items():
        if rule not in params:
            raise KeyError(f"unknown rule {rule!r}")
        params[rule].update(values)
    return params
