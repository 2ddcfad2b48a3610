"""Default job settings. Each can be overridden with a keyword argument on the jobs that use it."""

# Change capture: subscribed modules, output topic and exclusive start time in epoch seconds.
SUBSCRIBED_MODULES = ("Contacts", "Accounts")
CHANGE_TOPIC = "first_topic"
CAPTURE_START = 1580083200

# Batch scans: fallback start time and the boundaries that split a backlog into runs, in epoch seconds.
FALLBACK_START = 1568194862
SCAN_STOPS = (1580342400,)

# Replication: the target user who owns replicated records.
JOB_USER = "19x1"

# Generic producer: defaults for a null topic, key or value.
DEFAULT_TOPIC = "simple_topic"
DEFAULT_KEY = "default_key"
DEFAULT_VALUE = "default_value"

# Subscription and group for the generic consumer, and the message key for the activity file feed.
TRACED_TOPICS = "simple_topic, first_topic,get_topic , save_topic"
CONSUMER_GROUP = "group_default"
FEED_KEY = "mykey"

# Document index used when an operation does not specify one.
DEFAULT_INDEX = "ticket_access_information"

# Field used as a created ticket's key in the ticket topic and the access table.
TICKET_KEY_FIELD = "barcode"

TOPIC_PARTITIONS = 3
PERIOD = "1 minute"
