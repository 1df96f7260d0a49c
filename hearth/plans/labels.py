"""Statistic and member labels the reports select on.

These are the published labels of the source cubes; they are matched
exactly (case and white space count), so respelled rows are not selected.
"""

# hh_reference_person: statistics and total members
HOUSEHOLDS_BY_REFERENCE_PERSON = "Total private households"
PERSONS_BY_REFERENCE_PERSON = "All persons in private households"
ALL_AGES = "All ages"
ALL_MARITAL_STATES = "All marital status"
ALL_REFERENCE_PERSONS = "All reference persons"

# hh_composition: statistics and total member
HOUSEHOLDS_BY_COMPOSITION = "Total households"
PERSONS_BY_COMPOSITION = "Total persons"
ALL_COMPOSITIONS = "Total private households"

# hh_accommodation: total members
ALL_ACCOMMODATION = "All households"
ALL_FAMILY_UNITS = "All family units"
ALL_OCCUPANCIES = "All types of occupancy"

# housing_stock_areas: members
TOTAL_STOCK = "Total housing stock"
OTHER_VACANT = "Other vacant dwellings"

# legacy_households (2002 and 2006 county releases)
LEGACY_HOUSEHOLDS = "Private households"
LEGACY_PERSONS = "Persons in private households"
LEGACY_ALL_HOUSEHOLDS = "All households"

# population_change components scaled from thousands to persons
SCALED_COMPONENTS = ("Population", "Natural increase", "Net migration")
POPULATION_CHANGE_COMPONENT = "Population change"

# migration_flows
IMMIGRANTS = "Immigrants: All origins"
EMIGRANTS = "Emigrants: All destinations"
BOTH_SEXES = "Both sexes"

# population_projection
DEFAULT_SCENARIO = "Method - M1F1"

# Dwelling types used for demand, as normalised column names
DEMAND_TYPES = ("detached_house", "semi_detached_house",
                "flat_or_apartment_in_a_purpose_built_block")
DEMAND_AGE_GROUPS = ("25 - 29 years", "30 - 34 years")
