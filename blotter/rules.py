"""Business rules for the crime warehouse, defined as constants."""

from datetime import date

# Earliest report date included in the reporting model.
MODEL_START = date(2016, 1, 1)

# Keys and label for unknown dimension members.
UNKNOWN_CODE = 0
UNKNOWN_LETTER = "X"
UNKNOWN_STATUS = 6
UNKNOWN_LABEL = "Unknown"

# Sentinel values that the source uses for missing data.
MISSING_ETHNICITY = "-"
MISSING_AGE = 0
MISSING_COORDINATE = "0"

# District numbers are assigned to areas in whole blocks of this size.
DISTRICT_BLOCK = 100

# Characters treated as word boundaries when converting to title case.
WORD_SEPARATORS = " ;:!?,._-/&("

# Investigation status mappings: source code to key, and key to outcome and person type.
STATUS_KEYS = {"AA": 1, "JA": 2, "AO": 3, "JO": 4, "IC": 5}
STATUS_NAMES = {
    1: "Arrest",
    2: "Arrest",
    3: "No Arrest",
    4: "No Arrest",
    5: "Investigation",
}
PERSON_TYPES = {1: "Adult", 2: "Juvenile", 3: "Adult", 4: "Juvenile"}
LAST_ARREST_STATUS = 2
JUVENILE_ARREST_STATUS = 2

# Victim sex codes and their descriptions.
SEX_LABELS = {"M": "Male", "F": "Female"}

# Victim descent codes and their descriptions.
ETHNICITY_LABELS = {
    "A": "Asian (Other)",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latino/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "N": "Non-Hispanic/Non-Latino",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "Z": "Asian Indian",
}

# Descent codes by reporting group, and the default group for all other codes.
ETHNICITY_GROUPS = {
    "Asian": ("A", "C", "D", "F", "J", "K", "V", "Z"),
    "Latino": ("H",),
    "White": ("W",),
    "Black": ("B",),
}
OTHER_ETHNICITIES = "Other"

# Weapon codes classified as firearms.
FIREARM_CODES = (*range(101, 126), 500, 505)

# Victim age groups and their inclusive lower bounds.
AGE_GROUPS = {
    "1-10": 1,
    "11-20": 11,
    "21-30": 21,
    "31-40": 31,
    "41-50": 41,
    "51-60": 51,
    "61-70": 61,
    "70+": 71,
}

# Descriptions that override the source value, by crime code.
CRIME_NAME_OVERRIDES = {522: "VEHICLE, STOLEN - OTHER (MOTORIZED SCOOTERS, BIKES, ETC)"}

# Short display names for long crime names. The double spaces match the source data.
SHORT_CRIME_NAMES = {
    "Criminal Threats - No Weapon Displayed": "Criminal Threats",
    "Letters, Lewd  -  Telephone Calls, Lewd": "Lewd Letters or Calls",
    "Other Miscellaneous Crime": "Other Mixed Crimes",
}

# Maps crime description keywords to clusters. The first match wins.
CLUSTER_KEYWORDS = {
    "Homicide": "Homicide",
    "Theft Of Identity": "Identity Theft",
    "Theft ": "Theft",
    "Theft,": "Theft",
    "Shoplifting": "Theft",
    "Theft-": "Theft",
    "Robbery": "Robbery",
    "Stolen": "Stolen",
    "Burglary": "Burglary",
    "Rape": "Rape",
    "Vandalism": "Vandalism",
    "Bunco": "Bunco",
    "Lynching": "Lynching",
    "Assault": "Assault",
    "Credit Cards, Fraud": "Fraud",
    "Till Tap": "Shoplifting",
    "Battery": "Battery",
    "Kidnapping": "Kidnapping",
    "Abortion": "Abortion",
    "Violation Of": "Violation Of Court Order",
    "Document Worthless": "Document Worthless",
    "Dishonest Employee": "Employee Theft",
    "Shots Fired": "Shots Fired",
}

# Clusters classified as violent, spelled as in the source. Matching is case-insensitive.
VIOLENT_CLUSTERS = (
    "Homicide",
    "Rape",
    "Assault",
    "Shots Fired",
    "Purse Snatching",
    "Lynching",
    "Resisting Arrest",
    "Battery",
    "Bomb Scare",
    "Lascivious act with child",
    "Crm Agnst Chld (13 Or Under) (14-15 & Susp 10 Yrs Older)",
    "Human Trafficking - Commercial Sex Acts",
    "Human Trafficking - Involuntary Servitude",
    "Beastiality, Crime Against Nature Sexual Asslt With Anim",
    "Kidnapping",
    "Child Stealing",
    "Manslaughter, Negligent",
)

# Display names used when one of these descriptions is the most common crime.
TOP_CRIME_CAPTIONS = {
    "Intimate Partner - Simple Assault": "Intimate Partner - Assault",
    "Intimate Partner - Aggravated Assault": "Intimate Partner - Assault",
}

# Labels for the model's three flags.
VIOLENT, NON_VIOLENT = "Violent", "Non Violent"
FIREARM, NO_FIREARM = "Firearm", "No Firearm"
ARREST, NO_ARREST = "Arrest", "No Arrest"

# KPI card formats: (minimum count, divisor, decimals, suffix). Arrests are never shown in millions.
ARREST_CARD_TIERS = (
    (1_000, 1_000, 2, "K"),
    (10_000, 1_000, 1, "K"),
    (100_000, 1_000, 0, "K"),
)
CRIME_CARD_TIERS = (*ARREST_CARD_TIERS, (1_000_000, 1_000_000, 1, "M"))
