"""Models learned from the star: port traffic clusters, stay length, overstay risk."""
