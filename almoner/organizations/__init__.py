"""Organization resolution: mapping free-text donation targets to the catalog."""
