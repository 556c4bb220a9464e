"""Device labels from user-agent strings, by ordered rules (first match wins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device rules: the token searched for in the agent (case-sensitive) and its label.
# Order matters: iPod agents also say iPhone, and Android agents also say Linux.
DEVICE_RULES = [
    ("iPad", "Apple iPad"),
    ("iPod", "Apple iPod"),
    ("iPhone", "Apple iPhone"),
    ("Android", "Android Device"),
    ("Macintosh", "Apple Macintosh"),
    ("Windows", "Windows Desktop"),
    ("Linux", "Linux Desktop"),
]
UNKNOWN_DEVICE = "Unknown"


def device_label(agent: Column, rules=DEVICE_RULES, otherwise: str = UNKNOWN_DEVICE) -> Column:
    """Label of the first rule whose token occurs in the agent."""
    expr = None
    for token, label in rules:
        hit = agent.contains(token)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


# Detailed names in the style of a full user-agent analyzer: brand and model
# where the agent tells them, else the device class. Ordered, first match wins;
# each entry is a Java regular expression and the name it gives.
DETAILED_DEVICE_RULES = [
    (r"(?i)bot|crawler|spider", "Robot"),
    (r"iPad", "Apple iPad"),
    (r"iPod", "Apple iPod"),
    (r"iPhone", "Apple iPhone"),
    # Browsers that hide the model say K.
    (r"Android[^;)]*; K\)", "Android Device"),
    (r"Android[^;)]*; (SM-[^;)]+?)( Build/[^;)]*)?[;)]", "Samsung $1"),
    (r"Android[^;)]*; (Pixel[^;)]*?)( Build/[^;)]*)?[;)]", "Google $1"),
    (r"Android[^;)]*; (Tab[^;)]*?)( Build/[^;)]*)?[;)]", "Android Tablet $1"),
    (r"Android[^;)]*; ([^;)]+?)( Build/[^;)]*)?\)", "Android Device $1"),
    (r"Android", "Android Device"),
    (r"Macintosh", "Apple Macintosh"),
    (r"CrOS", "Google Chromebook"),
    (r"Windows Phone", "Windows Phone"),
    (r"Windows", "Windows Desktop"),
    (r"Linux", "Linux Desktop"),
]


def detailed_device_label(agent: Column) -> Column:
    """A model-level device name where the agent names the model."""
    expr = None
    for pattern, label in DETAILED_DEVICE_RULES:
        hit = agent.rlike(pattern)
        name = F.regexp_replace(F.regexp_extract(agent, pattern, 0), pattern, label) \
            if "$1" in label else F.lit(label)
        expr = F.when(hit, name) if expr is None else expr.when(hit, name)
    return F.trim(expr.otherwise(F.lit(UNKNOWN_DEVICE)))
