"""Readers, writers and table storage. All locations are Hadoop paths, so local disks and object stores work alike."""
