from support import duck, sf_root, spark, tiny_root

__all__ = ["duck", "sf_root", "spark", "tiny_root"]
