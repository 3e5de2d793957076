"""Named constants for the DICOM tags that the jobs read."""

META_LENGTH = "00020000"
TRANSFER_SYNTAX = "00020010"
CHARACTER_SET = "00080005"
IMAGE_TYPE = "00080008"
INSTANCE_UID = "00080018"
STUDY_DATE = "00080020"
ACCESSION_NUMBER = "00080050"
MODALITY = "00080060"
MANUFACTURER = "00080070"
INSTITUTION = "00080080"
INSTITUTION_ADDRESS = "00080081"
STUDY_DESCRIPTION = "00081030"
SERIES_DESCRIPTION = "0008103E"
MODEL_NAME = "00081090"
REFERENCED_IMAGES = "00081140"
REFERENCED_INSTANCE_UID = "00081155"
SOURCE_IMAGES = "00082112"
PATIENT_NAME = "00100010"
PATIENT_ID = "00100020"
BIRTH_DATE = "00100030"
PATIENT_SEX = "00100040"
IDENTITY_REMOVED = "00120062"
BODY_REGION = "00180015"
SLICE_THICKNESS = "00180050"
TUBE_VOLTAGE = "00180060"
REPETITION_TIME = "00180080"
ECHO_TIME = "00180081"
TUBE_CURRENT = "00181151"
FLIP_ANGLE = "00181314"
CT_DOSE_INDEX = "00189345"
STUDY_UID = "0020000D"
SERIES_UID = "0020000E"
INSTANCE_NUMBER = "00200013"
IMAGE_POSITION = "00200032"
IMAGE_ORIENTATION = "00200037"
SLICE_LOCATION = "00201041"
IMAGE_COMMENTS = "00204000"
SAMPLES_PER_PIXEL = "00280002"
FRAME_COUNT = "00280008"
PIXEL_ROWS = "00280010"
PIXEL_COLUMNS = "00280011"
PIXEL_SPACING = "00280030"
BITS_ALLOCATED = "00280100"
PIXEL_REPRESENTATION = "00280103"
PIXEL_DATA = "7FE00010"
