"""Column layouts of the provider files, in file order, for reading delimited text by position.

Each provider delivers text with a header; the reader binds fields to these columns by
position and casts them to these types.  The layouts are those of the providers' exports.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from fathom.sources.delimited import DelimitedScan, read_delimited

# occurrences: 50 columns
OCCURRENCE_COLUMNS = (
    ("gbifid", "bigint"), ("datasetkey", "string"), ("occurrenceid", "string"), ("kingdom", "string"),
    ("phylum", "string"), ("class", "string"), ("order", "string"), ("family", "string"), ("genus", "string"),
    ("species", "string"), ("infraspecificepithet", "string"), ("taxonrank", "string"),
    ("scientificname", "string"), ("verbatimscientificname", "string"),
    ("verbatimscientificnameauthorsh", "string"), ("countrycode", "string"), ("locality", "string"),
    ("stateprovince", "string"), ("occurrencestatus", "string"), ("individualcount", "string"),
    ("publishingorgkey", "string"), ("decimallatitude", "double"), ("decimallongitude", "double"),
    ("coordinateuncertaintyinmeters", "string"), ("coordinateprecision", "string"), ("elevation", "string"),
    ("elevationaccuracy", "string"), ("depth", "string"), ("depthaccuracy", "string"), ("eventdate", "string"),
    ("day", "string"), ("month", "string"), ("year", "string"), ("taxonkey", "string"),
    ("specieskey", "string"), ("basisofrecord", "string"), ("institutioncode", "string"),
    ("collectioncode", "string"), ("catalognumber", "string"), ("recordnumber", "string"),
    ("identifiedby", "string"), ("dateidentified", "string"), ("license", "string"),
    ("rightsholder", "string"), ("recordedby", "string"), ("typestatus", "string"),
    ("establishmentmeans", "string"), ("lastinterpreted", "string"), ("mediatype", "string"),
    ("issue", "string"),
)

# chemistry_samples: 109 columns
CHEMISTRY_COLUMNS = (
    ("expocode", "string"), ("cruise", "string"), ("station", "string"), ("region", "string"),
    ("castnumber", "string"), ("year", "double"), ("month", "double"), ("day", "double"), ("hour", "double"),
    ("minute", "double"), ("latitude", "double"), ("longitude", "double"), ("bottomdepth", "double"),
    ("maxsampdepth", "double"), ("bottle", "double"), ("pressure", "double"), ("depth", "double"),
    ("temperature", "double"), ("theta", "double"), ("salinity", "double"), ("salinityf", "double"),
    ("salinityqc", "double"), ("sigma0", "double"), ("sigma1", "double"), ("sigma2", "double"),
    ("sigma3", "double"), ("sigma4", "double"), ("gamma", "double"), ("oxygen", "double"),
    ("oxygenf", "double"), ("oxygenqc", "double"), ("aou", "double"), ("aouf", "double"),
    ("nitrate", "double"), ("nitratef", "double"), ("nitrateqc", "double"), ("nitrite", "double"),
    ("nitritef", "double"), ("silicate", "double"), ("silicatef", "double"), ("silicateqc", "double"),
    ("phosphate", "double"), ("phosphatef", "double"), ("phosphateqc", "double"), ("tco2", "double"),
    ("tco2f", "double"), ("tco2qc", "double"), ("talk", "double"), ("talkf", "double"), ("talkqc", "double"),
    ("fco2", "double"), ("fco2f", "double"), ("fco2temp", "double"), ("phts25p0", "double"),
    ("phts25p0f", "double"), ("phtsinsitutp", "double"), ("phtsinsitutpf", "double"), ("phtsqc", "double"),
    ("cfc11", "double"), ("pcfc11", "double"), ("cfc11f", "double"), ("cfc11qc", "double"),
    ("cfc12", "double"), ("pcfc12", "double"), ("cfc12f", "double"), ("cfc12qc", "double"),
    ("cfc113", "double"), ("pcfc113", "double"), ("cfc113f", "double"), ("cfc113qc", "double"),
    ("ccl4", "double"), ("pccl4", "double"), ("ccl4f", "double"), ("ccl4qc", "double"), ("sf6", "double"),
    ("psf6", "double"), ("sf6f", "double"), ("sf6qc", "double"), ("c13", "double"), ("c13f", "double"),
    ("c13qc", "double"), ("c14", "double"), ("c14f", "double"), ("c14err", "double"), ("h3", "double"),
    ("h3f", "double"), ("h3err", "double"), ("he3", "double"), ("he3f", "double"), ("he3err", "double"),
    ("he", "double"), ("hef", "double"), ("heerr", "double"), ("neon", "double"), ("neonf", "double"),
    ("neonerr", "double"), ("o18", "double"), ("o18f", "double"), ("toc", "double"), ("tocf", "double"),
    ("doc", "double"), ("docf", "double"), ("don", "double"), ("donf", "double"), ("tdn", "double"),
    ("tdnf", "double"), ("chla", "double"), ("chlaf", "double"), ("doi", "string"),
)

# geology_samples: 24 columns
GEOLOGY_COLUMNS = (
    ("repository", "string"), ("platform", "string"), ("cruiseid", "string"), ("sampleid", "string"),
    ("device", "string"), ("date", "string"), ("dateended", "string"), ("latitude", "double"),
    ("endlatitude", "double"), ("longitude", "double"), ("endlongitude", "double"), ("depth", "double"),
    ("enddepth", "double"), ("storage", "string"), ("corelength_cm", "double"), ("corediameter_cm", "double"),
    ("principalinv", "string"), ("physiogprovince", "string"), ("lake", "string"), ("igsn", "string"),
    ("altcruiseid", "string"), ("comments", "string"), ("nceiurl", "string"), ("imlgsnumber", "string"),
)

# edna_records: 151 columns
EDNA_COLUMNS = (
    ("basisofrecord", "string"), ("bibliographiccitation", "string"), ("brackish", "string"),
    ("catalognumber", "string"), ("class", "string"), ("classid", "string"), ("collectioncode", "string"),
    ("coordinateuncertaintyinmeters", "string"), ("country", "string"), ("date_end", "string"),
    ("date_mid", "string"), ("date_start", "string"), ("date_year", "string"), ("decimallatitude", "double"),
    ("decimallongitude", "double"), ("depth", "double"), ("eventdate", "string"), ("eventid", "string"),
    ("footprintwkt", "string"), ("identificationreferences", "string"), ("identificationremarks", "string"),
    ("infrakingdom", "string"), ("infrakingdomid", "string"), ("infraphylum", "string"),
    ("infraphylumid", "string"), ("institutioncode", "string"), ("kingdom", "string"), ("kingdomid", "string"),
    ("locality", "string"), ("marine", "string"), ("materialsampleid", "string"),
    ("maximumdepthinmeters", "double"), ("minimumdepthinmeters", "double"), ("modified", "string"),
    ("occurrenceid", "string"), ("occurrencestatus", "string"), ("order", "string"), ("orderid", "string"),
    ("organismquantity", "string"), ("organismquantitytype", "string"), ("phylum", "string"),
    ("phylumid", "string"), ("recordedby", "string"), ("samplesizeunit", "string"),
    ("samplesizevalue", "string"), ("samplingprotocol", "string"), ("scientificname", "string"),
    ("scientificnameid", "string"), ("subkingdom", "string"), ("subkingdomid", "string"),
    ("subphylum", "string"), ("subphylumid", "string"), ("taxonrank", "string"), ("id", "string"),
    ("dataset_id", "string"), ("node_id", "string"), ("dropped", "string"), ("absence", "string"),
    ("originalscientificname", "string"), ("aphiaid", "string"), ("flags", "string"), ("bathymetry", "string"),
    ("shoredistance", "string"), ("sst", "string"), ("sss", "string"), ("family", "string"),
    ("familyid", "string"), ("genus", "string"), ("genusid", "string"), ("species", "string"),
    ("speciesid", "string"), ("specificepithet", "string"), ("subfamily", "string"), ("subfamilyid", "string"),
    ("subgenus", "string"), ("subgenusid", "string"), ("tribe", "string"), ("tribeid", "string"),
    ("suborder", "string"), ("suborderid", "string"), ("superfamily", "string"), ("superfamilyid", "string"),
    ("associatedoccurrences", "string"), ("associatedsequences", "string"), ("datasetid", "string"),
    ("geodeticdatum", "string"), ("locationid", "string"), ("nameaccordingto", "string"),
    ("parenteventid", "string"), ("taxonid", "string"), ("verbatimidentification", "string"),
    ("waterbody", "string"), ("subclass", "string"), ("subclassid", "string"), ("infraclass", "string"),
    ("infraclassid", "string"), ("superclass", "string"), ("superclassid", "string"), ("superorder", "string"),
    ("superorderid", "string"), ("datasetname", "string"), ("day", "string"), ("enddayofyear", "string"),
    ("eventtime", "string"), ("license", "string"), ("maximumdistanceabovesurfaceinmeters", "string"),
    ("minimumdistanceabovesurfaceinmeters", "string"), ("month", "string"), ("recordnumber", "string"),
    ("startdayofyear", "string"), ("year", "string"), ("unaccepted", "string"),
    ("scientificnameauthorship", "string"), ("parvphylum", "string"), ("parvphylumid", "string"),
    ("megaclass", "string"), ("megaclassid", "string"), ("subterclass", "string"), ("subterclassid", "string"),
    ("associatedreferences", "string"), ("infraorder", "string"), ("infraorderid", "string"),
    ("ownerinstitutioncode", "string"), ("stateprovince", "string"), ("gigaclass", "string"),
    ("gigaclassid", "string"), ("collectionid", "string"), ("continent", "string"), ("countrycode", "string"),
    ("fieldnumber", "string"), ("identifiedby", "string"), ("identifiedbyid", "string"),
    ("individualcount", "string"), ("institutionid", "string"), ("occurrenceremarks", "string"),
    ("preparations", "string"), ("recordedbyid", "string"), ("type", "string"), ("verbatimdepth", "string"),
    ("dateidentified", "string"), ("lifestage", "string"), ("sex", "string"), ("parvorder", "string"),
    ("parvorderid", "string"), ("section", "string"), ("sectionid", "string"), ("subsection", "string"),
    ("subsectionid", "string"), ("identificationqualifier", "string"), ("subspecies", "string"),
    ("subspeciesid", "string"),
)


_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}


def schema_of(columns) -> StructType:
    """Spark schema from (name, type) pairs."""
    return StructType([StructField(name, _TYPES[kind]) for name, kind in columns])


OCCURRENCE_SCHEMA = schema_of(OCCURRENCE_COLUMNS)
CHEMISTRY_SCHEMA = schema_of(CHEMISTRY_COLUMNS)
GEOLOGY_SCHEMA = schema_of(GEOLOGY_COLUMNS)
EDNA_SCHEMA = schema_of(EDNA_COLUMNS)


def read_occurrence(spark: SparkSession, path: str, quoting: bool = True, strict: bool = True) -> DelimitedScan:
    """Occurrence export: tab-separated, 50 columns, key gbifid."""
    return read_delimited(spark, path, OCCURRENCE_SCHEMA, sep="\t", quoting=quoting, strict=strict)


def read_chemistry(spark: SparkSession, path: str, strict: bool = True) -> DelimitedScan:
    """Water-bottle export: comma-separated, 109 columns, no key."""
    return read_delimited(spark, path, CHEMISTRY_SCHEMA, sep=",", strict=strict)


def read_geology(spark: SparkSession, path: str, strict: bool = True) -> DelimitedScan:
    """Seafloor sample export: comma-separated, 24 columns, no key."""
    return read_delimited(spark, path, GEOLOGY_SCHEMA, sep=",", strict=strict)


def read_edna(spark: SparkSession, path: str, strict: bool = True) -> DelimitedScan:
    """eDNA export: comma-separated, 151 columns, UUID key id."""
    return read_delimited(spark, path, EDNA_SCHEMA, sep=",", strict=strict)
