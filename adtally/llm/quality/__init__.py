"""Quality rules with thresholds learned per language and source. All processing runs in the JVM."""
