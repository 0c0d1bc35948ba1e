"""The record patterns and formats the log jobs match against.

These are fixed by the data formats: the audit line layout of the storage audit log,
the Common Log Format of web servers, and the digit-message separator of the generator.
"""

# Audit record: groups allowed, user, command and source path of the first occurrence.
AUDIT_RECORD_PATTERN = r"allowed=(\S+)\s+user=(\S+)\s+cmd=(\S+)\s+src=(\S+)"
AUDIT_FIELDS = ("allowed", "user_name", "command", "src")

# Common Log Format prefix, matched from the first character; any text may follow
# (the combined format appends referrer and agent).
ACCESS_LINE_PATTERN = r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)'
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Combined Log Format tail after the size: quoted referrer and quoted user agent.
COMBINED_TAIL_PATTERN = r' "([^"]*)" "([^"]*)"'

# Appointment times of the visitor log, e.g. 4/12/25 8:04.
APPOINTMENT_TIME_FORMAT = "M/d/yy H:mm"

# Separator between the digits of a generated message, e.g. 3XXXX0XXXX7.
MESSAGE_WORD_SEPARATOR = "XXXX"
