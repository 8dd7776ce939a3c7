"""Load jobs for the nightly exports, the batch entry point and the nightly pipeline."""
