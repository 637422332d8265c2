"""Multi-step warehouse workflows: build, refresh and the nightly run."""
