"""Jobs over a directory of input tables: each function takes (spark, base_dir) and returns a DataFrame.

They bind the operators to the corpus tables (see `featherlens.tables`) with the default parameters a
data team runs. Jobs that store tables write them under the session's shared work folder
(`featherlens.session.work_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from featherlens.functions.paths import crop_path as crop_path_expr
from featherlens.functions.paths import group_dir, image_filename, is_image_path, local_path, sub_dirs
from featherlens.functions.paths import normalize_group_name as normalize_group_name_expr
from featherlens.functions.text import has_text
from featherlens.operators import detections as det
from featherlens.operators import faces as fc
from featherlens.operators import metadata as md
from featherlens.operators import ocr
from featherlens.operators import records as rec
from featherlens.operators import reports as rp
from featherlens.operators import sampling as smp
from featherlens.operators import search as srch
from featherlens.operators.backlog import backlog
from featherlens.operators.posts import matched_posts
from featherlens.operators.run_comparison import FOUND, KEPT, compared_boxes, outcomes_by_label
from featherlens.operators.spread import meme_spread as spread_of_memes
from featherlens.operators.terms import group_terms
from featherlens.operators.themes import theme_clusters as cluster_themes
from featherlens.operators.trends import trending_words as words_on_the_rise
from featherlens.operators.virality import fit_virality, is_test_post, score_factors
from featherlens.operators.files import duplicate_files
from featherlens.operators.inference import Factory
from featherlens.operators.layout import flatten_manifest
from featherlens.operators.merge import distinct_records, merge_into_table
from featherlens.operators.pixels import COLOR_FIELDS, crop_regions
from featherlens.operators.pixels import decode_images as decode_images_op
from featherlens.operators.projection import pca_embeddings as project_embeddings
from featherlens.plans import extraction as ex
from featherlens.plans.analysis import export_annotation_sample as export_sample
from featherlens.plans.ocr_metadata import OCR_TABLE_COLUMNS, report_counts
from featherlens.plans.ocr_metadata import ocr_with_metadata as build_ocr_table
from featherlens.plans.search_vectors import image_text_vectors
from featherlens.plans.two_stage import CROP_TABLE_SCHEMA, StagePaths
from featherlens.plans.two_stage import two_stage_run as run_two_stage
from featherlens.session import stored, work_dir
from featherlens.sources import stage_tables as st
from featherlens.sources.csv import read_metadata_csv, write_metadata_csv
from featherlens.sources.files import export_crop_files
from featherlens.tables import CorpusTables, read_as_stored


def _t(spark: SparkSession, base_dir: str) -> CorpusTables:
    return CorpusTables(spark, base_dir)


def _inputs(t: CorpusTables) -> ex.VisionInputs:
    return ex.VisionInputs(t.image_files, t.detector_runs, t.raw_detections, t.face_scores)


def _kept(t: CorpusTables) -> DataFrame:
    log = det.attempt_log(t.detector_runs)
    return det.kept_boxes(log, t.raw_detections)


def _scannable_kept(t: CorpusTables) -> DataFrame:
    """Kept boxes of scannable images (what the crop jobs work on)."""
    scannable = t.image_files.filter(is_image_path("path")).select("path")
    log = det.attempt_log(t.detector_runs).join(scannable, "path", "left_semi")
    return det.kept_boxes(log, t.raw_detections)


def _crops(t: CorpusTables, keep_pixels: bool = False, colors: bool = False) -> DataFrame:
    scannable = t.image_files.filter(is_image_path("path"))
    log = det.attempt_log(t.detector_runs).join(scannable.select("path"), "path", "left_semi")
    return crop_regions(scannable, det.kept_boxes(log, t.raw_detections), keep_pixels, colors=colors)


def _stored_by_group(df: DataFrame, name: str) -> DataFrame:
    """`df` written in one folder per group and read back.

    The files keep the group too, since a folder name cannot tell an empty group from a missing one.
    """
    out = work_dir(df.sparkSession, name)
    st.write_partitioned(df.withColumn("stored_group", F.col("subreddit")), out)
    schema = StructType([*df.schema.fields, StructField("stored_group", StringType())])
    table = df.sparkSession.read.schema(schema).parquet(out)
    return table.withColumn("subreddit", F.col("stored_group")).select(*df.columns)


def stage_b_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records of the stored text-stage payloads (repeats kept)."""
    stored = _t(spark, base_dir).stage_dumps.filter(F.col("stage") == "b")
    return rec.explode_to_columns(stored)


# ---- paths and files -------------------------------------------------------------------------------

def filter_image_files(spark: SparkSession, base_dir: str, ignore_case: bool = False) -> DataFrame:
    """Files whose name has an image extension (.jpg, .jpeg, .png; any case only with ignore_case)."""
    return _t(spark, base_dir).image_files.filter(is_image_path("path", ignore_case)).select("path")


def parse_image_path(spark: SparkSession, base_dir: str, ignore_case: bool = False) -> DataFrame:
    """Every file's group directory (after the first '/images/') and image file name ('' when none)."""
    return _t(spark, base_dir).image_files.select(
        "path", group_dir("path").alias("subreddit"), image_filename("path", ignore_case).alias("filename"))


def local_path_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every file's local file system path (file URI schemes removed)."""
    return _t(spark, base_dir).image_files.select("path", local_path("path").alias("local"))


def normalize_group_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every directory name below '/images/' with its cleaned group name."""
    dirs = _t(spark, base_dir).image_files.select(F.explode(sub_dirs("path")).alias("dir_name")).distinct()
    return dirs.select("dir_name", normalize_group_name_expr("dir_name").alias("group_name"))


def corpus_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image files per group directory, extensions in any case; '' collects files outside groups."""
    files = _t(spark, base_dir).image_files.filter(is_image_path("path", ignore_case=True))
    return files.groupBy(group_dir("path").alias("subreddit")).agg(F.count(F.lit(1)).alias("n_images"))


def preview(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The first n scannable images in path order, with their size, for trial runs."""
    files = _t(spark, base_dir).image_files.filter(is_image_path("path")).select("path", "length")
    return smp.preview(files, "path", n)


def run_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images that the next run still has to process, with the step at which each resumes."""
    t = _t(spark, base_dir)
    return backlog(t.image_files, t.detector_runs, t.raw_detections, t.record_embeddings)


def virality_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's score and hour beside its image's features, stored by group.

    Posts whose score is not usable go to a table of their own.
    """
    features = stored(matched_posts(text_records(spark, base_dir), _t(spark, base_dir).post_metadata), "post-features")
    st.write_partitioned(features.filter("score is null"), work_dir(spark, "posts-without-score"))
    return _stored_by_group(features.filter("score is not null"), "virality-features")


def virality_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The image, text and time features ranked by how strongly each goes with a post's score."""
    return score_factors(virality_features(spark, base_dir))


def meme_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each two groups, the memes that one posted first and the other took up, and the median days until then."""
    t = _t(spark, base_dir)
    return spread_of_memes(t.image_files, t.post_metadata)


def trending_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k words of every week whose share of the posts rose most against the week before."""
    t = _t(spark, base_dir)
    return words_on_the_rise(build_ocr_table(t.image_files, t.ocr_tokens, t.post_metadata), k)


def virality_chances(posts: DataFrame) -> DataFrame:
    """Train a model of what goes viral on `posts`, save it, and score the posts that it has not seen."""
    fitted = fit_virality(posts, work_dir(posts.sparkSession, "virality-model") + "/model")
    tested = fitted.probabilities(posts.filter(is_test_post()))
    viral = F.coalesce(F.col("score") > F.lit(fitted.viral_above), F.lit(False))
    return tested.select("path", "filename", viral.alias("viral"), "probability")


def theme_clusters(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """All records grouped into themes by the meaning of their text; also writes how the themes spread over the groups."""
    found = stored(cluster_themes(_t(spark, base_dir).record_embeddings, k).withColumn("subreddit", group_dir("path")),
                   "theme-records")
    (found.groupBy("cluster", "subreddit").agg(F.count("*").alias("records"))
     .write.mode("overwrite").parquet(work_dir(spark, "themes-by-group")))
    return found.select("path", "detection_id", "subreddit", "cluster", "distance")


def seeded_sample(spark: SparkSession, base_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A reproducible sample of n file paths, ranked by the MD5 of '<seed>:<path>'."""
    return smp.seeded_sample(_t(spark, base_dir).image_files.select("path"), "path", n, seed).select("rank", "path")


def decode_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every file decoded into height, width and BGR pixels; undecodable files flagged, never dropped."""
    return decode_images_op(_t(spark, base_dir).image_files)


def duplicate_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reposted files: files whose bytes equal another file's, with the group size and first path."""
    return duplicate_files(_t(spark, base_dir).image_files)


# ---- detector ---------------------------------------------------------------------------------------

def resolve_detector_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One final detector outcome per image from a log with retries, restarts and repeated rows."""
    return det.resolve_attempts(_t(spark, base_dir).detector_runs)


def number_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept boxes numbered from 0 per image, or one -1 row for an image without kept boxes."""
    t = _t(spark, base_dir)
    return det.number_detections(t.detector_runs, t.raw_detections)


def record_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per image: whether it has kept boxes, its record status and the detector error messages."""
    t = _t(spark, base_dir)
    return det.record_status(t.detector_runs, t.raw_detections)


def detect_objects(spark: SparkSession, base_dir: str, threshold: float = det.DEFAULT_THRESHOLD) -> DataFrame:
    """Per image: kept boxes (label, conf, bbox) in order, status and detector error, replayed from the log."""
    t = _t(spark, base_dir)
    return det.detect_objects_from_log(t.detector_runs, t.raw_detections, threshold)


def normalize_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw box as an integer box, a label and the crop window clamped to the logged image size."""
    t = _t(spark, base_dir)
    return det.normalize_boxes(t.raw_detections, t.detector_runs)


def box_overlays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drawing geometry of every kept box: rectangle origin, size and label anchor."""
    return det.box_overlays(_kept(_t(spark, base_dir)))


def distinct_detected_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images with at least one kept box and how many they have."""
    t = _t(spark, base_dir)
    log = det.attempt_log(t.detector_runs)
    return det.distinct_detected_images(det.detection_records(log, det.kept_boxes(log, t.raw_detections)))


def detections_for_images(spark: SparkSession, base_dir: str, n: int = 6, seed: int = 30) -> DataFrame:
    """All kept boxes of a seeded sample of n images that have detections."""
    kept = _kept(_t(spark, base_dir))
    sample = smp.seeded_keys(kept, "path", n, seed)
    return kept.join(sample, "path", "left_semi").select("path", "detection_id", "label", "bbox")


def detected_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The kept boxes of scannable images, as the vision stage records them."""
    return _scannable_kept(_t(spark, base_dir)).select("path", "detection_id", "label", "conf", "bbox")


def compare_detector_runs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per label, how many boxes of a detector run stay, change label, vanish or appear in another run.

    The changed boxes are also written, with their image path, for inspection.
    """
    boxes = stored(compared_boxes(old, new), "compared-boxes")
    (boxes.filter(~F.col("outcome").isin(KEPT, FOUND))
     .write.mode("overwrite").parquet(work_dir(boxes.sparkSession, "changed-boxes")))
    return outcomes_by_label(boxes)


def approx_label_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label: exact box count and an approximate count of distinct images (HyperLogLog++)."""
    return rp.label_distinct_images(_kept(_t(spark, base_dir)))


def approx_confidence_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label: exact box count and approximate median and 90th percentile of confidence."""
    return rp.label_confidence_quantiles(_kept(_t(spark, base_dir)))


# ---- pixels and faces -------------------------------------------------------------------------------

def crop_regions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept box of a scannable image cut out of its decoded image (window and BGR pixels)."""
    return _crops(_t(spark, base_dir), keep_pixels=True).select("path", "detection_id", "has_crop", "crop_box", "crop")


def color_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Colour statistics of every crop: RGB means and deviations, HSV means on the 8-bit scale."""
    crops = _crops(_t(spark, base_dir), colors=True)
    return crops.filter(F.col("has_crop")).select("path", "detection_id", *COLOR_FIELDS)


def crop_path(spark: SparkSession, base_dir: str, crops_root: str = ex.DEFAULT_CROPS_ROOT) -> DataFrame:
    """The crop file name of every kept box (null when the box has no crop)."""
    crops = _crops(_t(spark, base_dir))
    return crops.select("path", "detection_id",
                        F.when(F.col("has_crop"), crop_path_expr("path", "detection_id", crops_root)).alias("crop_path"))


def face_emotions(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-face emotion scores, dominant emotion and error flag of every box with a crop."""
    t = _t(spark, base_dir)
    return fc.face_emotions(_crops(t), t.face_scores)


def dominant_emotion(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest-scoring emotion of every face row."""
    return fc.dominant_emotions(_t(spark, base_dir).face_scores)


# ---- OCR --------------------------------------------------------------------------------------------

def join_ocr_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """OCR tokens joined into one text per image or crop, with the stripped text and an error flag."""
    return ocr.join_ocr_tokens(_t(spark, base_dir).ocr_tokens)


def filter_has_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined OCR texts that are not blank after stripping Unicode whitespace."""
    texts = ocr.join_ocr_tokens(_t(spark, base_dir).ocr_tokens)
    return ocr.filter_has_text(texts).select("path", "det_index", "text")


def ocr_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-image OCR of every scannable image: tokens with confidence, joined text and error."""
    t = _t(spark, base_dir)
    return ocr.ocr_images(t.image_files.filter(is_image_path("path")), t.ocr_tokens)


def ocr_crops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crop OCR text of every kept box ('' without crop or text)."""
    t = _t(spark, base_dir)
    return ocr.ocr_crops(_crops(t), t.ocr_tokens)


def ocr_token_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every OCR token with its confidence rounded to two places."""
    return ocr.ocr_token_confidence(_t(spark, base_dir).ocr_tokens)


def group_text_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent whole-image OCR words of every group, with occurrences and images."""
    return group_terms(_t(spark, base_dir).ocr_tokens, k)


# ---- extraction stages ------------------------------------------------------------------------------

def vision_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage A records as one lazy plan (nothing stored)."""
    return ex.vision_stage(_inputs(_t(spark, base_dir)))


def text_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage B records as one lazy plan over Stage A (nothing stored)."""
    t = _t(spark, base_dir)
    vision = ex.vision_from_measured(ex.measured_records(_inputs(t)), t.face_scores)
    return ex.text_from_vision(vision, t.ocr_tokens, t.record_embeddings)


def vision_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage A as a job: store the crop store and the vision table by group, return the stored table."""
    return two_stage_run(spark, base_dir, skip_stage_b=True)


def text_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage B as a job: store Stage A, read it back, store the text table by group, return it."""
    return two_stage_run(spark, base_dir)


def embedding_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text each record would embed: crop text, image text, label, file name, then path basename."""
    return text_records(spark, base_dir).select("path", "detection_id", "embedding_text")


def single_pass_features(spark: SparkSession, base_dir: str, metadata_csv: str | None = None) -> DataFrame:
    """Vision and text features in one job, stored by group; returns the stored table.

    The metadata path is accepted for compatibility and not read.
    """
    t = _t(spark, base_dir)
    return _stored_by_group(ex.single_pass_features(_inputs(t), t.ocr_tokens, t.record_embeddings), "single-pass")


def filter_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record keys selected as real detections, boxes, crops, and crops with text (one row per mode)."""
    records = text_records(spark, base_dir)
    crop = F.coalesce(F.col("has_crop"), F.lit(False))
    modes = {
        "detected": F.col("detection_id") >= 0,
        "boxed": F.col("bbox").isNotNull(),
        "cropped": crop,
        "cropped_text": crop & has_text("ocr_text"),
    }
    tagged = records.select("path", "detection_id", F.array(*[
        F.when(cond, F.lit(name)) for name, cond in modes.items()]).alias("_modes"))
    return tagged.select(F.explode("_modes").alias("mode"), "path", "detection_id").filter(F.col("mode").isNotNull())


def group_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group: images, records, detections, person detections, mean confidence and faces."""
    return rp.group_feature_profile(vision_records(spark, base_dir))


def emotion_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group: how often each dominant emotion occurs and its share of the group's faces."""
    return rp.emotion_by_group(vision_records(spark, base_dir))


def label_share_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and label: kept boxes of scannable images, images with the label, share of the group's boxes."""
    return rp.label_share_by_group(_scannable_kept(_t(spark, base_dir)))


def color_profile_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label: number of crops and their average colour."""
    return rp.color_profile_by_label(vision_records(spark, base_dir))


# ---- stored payloads and reports -------------------------------------------------------------------

def postprocess_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flatten the stored text-stage payloads to typed records, store them by group and return the stored table."""
    return _stored_by_group(stage_b_records(spark, base_dir), "postprocessed")


def explode_to_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored vision payloads flattened to typed records (one column per known field)."""
    stored = _t(spark, base_dir).stage_dumps.filter(F.col("stage") == "a")
    return rec.explode_to_columns(stored, fields=(
        "detection_id", "label", "conf", "bbox", "crop_path", "status", "dominant_emotion", "yolo_error",
        "stage_a_error"))


def explode_to_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored text-stage payloads flattened to one string map and JSON text per record."""
    return rec.explode_to_map(_t(spark, base_dir).stage_dumps.filter(F.col("stage") == "b"))


def records_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored row: whether its payload parses, its record count and the records as JSON."""
    return rec.records_json(_t(spark, base_dir).stage_dumps)


def stage_json_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-stage payload audit; unreadable payload rows are written to a quarantine table with their path."""
    stored = _t(spark, base_dir).stage_dumps
    rec.unreadable_payloads(stored).write.mode("overwrite").parquet(work_dir(spark, "quarantine"))
    return rec.stage_json_audit(stored)


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored text-stage records per status (null included)."""
    return rp.status_counts(stage_b_records(spark, base_dir))


def error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored text-stage records carrying an error and a detector error."""
    return rp.error_counts(stage_b_records(spark, base_dir))


def error_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first stored records with an error (5) and with a detector error (3)."""
    return rp.error_rows(stage_b_records(spark, base_dir))


def top_labels(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The k most frequent labels of the stored text-stage records."""
    return rp.top_labels(stage_b_records(spark, base_dir), k)


def confidence_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, exact median, min, max and count of usable confidences of the stored records."""
    return rp.confidence_stats(stage_b_records(spark, base_dir))


def ocr_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of stored records with non-blank crop text and image text."""
    return rp.ocr_coverage(stage_b_records(spark, base_dir))


def embedding_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embedding lengths, count and share of usable vectors of the stored records."""
    return rp.embedding_health(stage_b_records(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-line summary of the stored text-stage run."""
    return rp.run_summary(stage_b_records(spark, base_dir))


def stage_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images followed through source files, vision records, text records and final rows."""
    t = _t(spark, base_dir)
    images = md.image_names(t.image_files)
    # Text records are vision records plus columns, one for one: compute them once, store the few columns
    # the funnel counts, and read every stage's figures from that table.
    text = stored(text_records(spark, base_dir).select("path", "label", "status", "ocr_text", "ocr_global_text"),
                  "funnel-records")
    return rp.stage_funnel(images, text, text, text)


# ---- metadata ---------------------------------------------------------------------------------------

def normalize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every metadata column with its normalised name (fails on a collision)."""
    return md.column_report(read_as_stored(spark, base_dir, "post_metadata"))


def prepare_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata ready for the join: file name column renamed, group columns dropped."""
    return md.prepare_metadata(_t(spark, base_dir).post_metadata)


def metadata_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata row count, null file names and required columns (fails without filename)."""
    return md.metadata_quality(read_as_stored(spark, base_dir, "post_metadata"))


def join_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scannable images left-joined to metadata on file name alone."""
    t = _t(spark, base_dir)
    joined = md.join_metadata(md.image_names(t.image_files), t.post_metadata)
    return joined.select("path", "subreddit", "filename", "post_title", "score", "author")


def metadata_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images without metadata, orphan metadata rows, null and repeated file names."""
    t = _t(spark, base_dir)
    return md.metadata_coverage(md.image_names(t.image_files), t.post_metadata)


# ---- embeddings -------------------------------------------------------------------------------------

def filter_valid_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored embeddings that are usable (non-null, non-empty, not all zeros)."""
    e = _t(spark, base_dir).record_embeddings
    return srch.valid_embeddings(e).select("path", "detection_id", "model_name", "embedding")


def cosine_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding scored against the query vector (default: the first record's)."""
    e = _t(spark, base_dir).record_embeddings
    q = srch.default_query(e)
    if q is None:
        return spark.createDataFrame([], "path string, detection_id int, score double")
    return srch.cosine_scores(e, q)


def semantic_search(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Exact cosine top-k records for the query vector."""
    return srch.semantic_search(_t(spark, base_dir).record_embeddings, k=k)


def group_semantic_search(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Exact cosine top-k records for the query vector within each group."""
    return srch.group_semantic_search(_t(spark, base_dir).record_embeddings, k=k)


def nearest_records(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For every distinct usable embedding, its k most similar other records (exact)."""
    return srch.nearest_records(_t(spark, base_dir).record_embeddings, k=k)


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of records with nearly identical embeddings (LSH proposals scored exactly)."""
    return srch.near_duplicate_vectors(_t(spark, base_dir).record_embeddings)


# ---- stored tables and exports ----------------------------------------------------------------------

def _metadata(spark: SparkSession, base_dir: str, metadata_csv: str | None) -> DataFrame:
    """The post metadata: from a CSV file when given, else from the corpus table."""
    return read_metadata_csv(spark, metadata_csv) if metadata_csv else _t(spark, base_dir).post_metadata


def consolidate_metadata(spark: SparkSession, base_dir: str, metadata_csv: str | None = None) -> DataFrame:
    """Normalise metadata headers, check required columns, write CSV and read it back."""
    meta = _metadata(spark, base_dir, metadata_csv)
    norm = md.normalize_columns(meta)
    quality = md.metadata_quality(meta).first()
    md.log.info("metadata: %d rows, %d null filenames", quality["rows"], quality["null_filenames"])
    out = work_dir(spark, "metadata-csv")
    write_metadata_csv(norm, out)
    return read_metadata_csv(spark, out).select(*norm.columns)


def write_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write scannable images (path, subreddit, filename) by group and read them back with a fixed schema."""
    out = work_dir(spark, "images-by-group")
    st.write_partitioned(md.image_names(_t(spark, base_dir).image_files), out)
    return st.read_partitioned(spark, out, "path string, filename string, subreddit string").select(
        "path", "subreddit", "filename")


def write_crops(spark: SparkSession, base_dir: str, export_files: bool = False,
                crops_root: str = ex.DEFAULT_CROPS_ROOT) -> DataFrame:
    """Store every kept box's crop losslessly (BGR bytes) with its size and file name; read the store back.

    With `export_files` each crop is also written as a PNG file at its crop_path under `crops_root`.
    """
    out = work_dir(spark, "crop-store")
    measured = ex.measured_records(_inputs(_t(spark, base_dir)), crops_root=crops_root, keep_pixels=True)
    ex.crop_store(measured).write.mode("overwrite").parquet(out)
    store = spark.read.schema(CROP_TABLE_SCHEMA).parquet(out)
    if export_files:
        export_crop_files(store)
    return store.select("path", "detection_id", "crop_width", "crop_height", "crop", "crop_path")


def export_annotation_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 500 records with crop text, exported as CSV for manual labelling."""
    return export_sample(text_records(spark, base_dir), work_dir(spark, "annotation-sample") + "/sample")


def split_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store record features without vectors and the vectors keyed by (path, detection_id); return the vectors."""
    e = _t(spark, base_dir).record_embeddings
    out = work_dir(spark, "split-embeddings")
    e.drop("embedding").write.mode("overwrite").parquet(out + "/features")
    vectors = e.groupBy("path", "detection_id").agg(F.first("embedding").alias("embedding"))
    vectors = vectors.withColumn("dim", F.size("embedding").try_cast("int"))
    vectors = vectors.withColumn("dim", F.when(F.col("embedding").isNotNull(), F.col("dim")))
    vectors.write.mode("overwrite").parquet(out + "/vectors")
    return spark.read.schema("path string, detection_id int, embedding array<float>, dim int").parquet(out + "/vectors")


def ocr_with_metadata(spark: SparkSession, base_dir: str, metadata_csv: str | None = None) -> DataFrame:
    """OCR table joined to metadata, written by group; returns the stored table."""
    t = _t(spark, base_dir)
    table = build_ocr_table(t.image_files, t.ocr_tokens, _metadata(spark, base_dir, metadata_csv))
    meta_cols = [c for c in table.columns if c not in OCR_TABLE_COLUMNS and c != "_matched"]
    result = _stored_by_group(table.select(*OCR_TABLE_COLUMNS, *meta_cols), "ocr-table")
    report_counts(result)
    return result


def image_text_embeddings(images: DataFrame, pixels: DataFrame, tokens: DataFrame, image_encoder: Factory,
                          text_encoder: Factory, text_size: int) -> DataFrame:
    """Image and text vectors of every scanned image from the user's own models, stored by group."""
    return _stored_by_group(image_text_vectors(images, pixels, tokens, image_encoder, text_encoder, text_size),
                            "search-vectors")


def ocr_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct images, empty texts and metadata misses of the OCR-with-metadata table."""
    t = _t(spark, base_dir)
    return rp.ocr_audit(build_ocr_table(t.image_files, t.ocr_tokens, t.post_metadata))


def two_stage_run(spark: SparkSession, base_dir: str, skip_stage_a: bool = False, skip_stage_b: bool = False,
                  repartition: int = 16, stage_root: str | None = None) -> DataFrame:
    """Vision stage, then text stage, through stored tables; either stage can be skipped or repeated.

    Returns the final stored table (the vision table when the text stage is skipped).
    """
    root = stage_root or work_dir(spark, "two-stage")
    paths = StagePaths(vision=root + "/stage_a", crops=root + "/crops", text=root + "/stage_b")
    t = _t(spark, base_dir)
    return run_two_stage(_inputs(t), t.ocr_tokens, t.record_embeddings, paths, skip_stage_a, skip_stage_b, repartition)


def upsert_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the text-stage records into the stored final table built from the stored payloads."""
    columns = ["path", "detection_id", "label", "status", "subreddit"]
    table = work_dir(spark, "feature-table") + "/records"
    existing = distinct_records(stage_b_records(spark, base_dir)).withColumn("subreddit", group_dir("path"))
    st.write_partitioned(existing.select(*columns, F.lit("existing").alias("source")), table)
    merge_into_table(table, text_records(spark, base_dir).select(*columns))
    schema = "path string, detection_id int, label string, status string, source string, subreddit string"
    return st.read_partitioned(spark, table, schema).drop("subreddit")


def pca_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct usable embeddings projected on their principal components."""
    return project_embeddings(_t(spark, base_dir).record_embeddings)


def flatten_layout(spark: SparkSession, base_dir: str, root: str = "/data/images_flat") -> DataFrame:
    """Manifest that re-files a nested image tree as <root>/<group>/<file name>, marking name collisions."""
    return flatten_manifest(_t(spark, base_dir).image_files, root).select("path", "subreddit", "dest_path", "collides")


def scannable_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scannable image paths with group and file name."""
    return md.image_names(_t(spark, base_dir).image_files)
