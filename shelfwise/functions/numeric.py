"""Vector arithmetic and error metrics, all in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_DECIMALS = 9


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of the same length."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm of an array."""
    return F.aggregate(vector, F.lit(0.0), _add_square)


def unit_vector(vector: Column | str) -> Column:
    """Divide an array by its L2 norm, which must be nonzero."""

    def normalize(total: Column) -> Column:
        return F.transform(vector, lambda x: x / F.sqrt(total))

    return F.aggregate(vector, F.lit(0.0), _add_square, normalize)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays of the same length."""
    return squared_norm(F.zip_with(left, right, lambda x, y: x.cast("double") - y))


def rounded_sort_key(value: Column | str) -> Column:
    """Return a sort key that treats values equal to nine decimal places as ties.

    The low-order bits of a distributed sum depend on summation order. Ranking on this key stops
    that floating-point noise from breaking ties between mathematically equal scores.
    """
    return F.rint(_to_column(value) * 10.0**TIE_DECIMALS)


def error(
    prediction: Column | str = "prediction", rating: Column | str = "rating"
) -> Column:
    """Return the residual: the rating minus its prediction."""
    return _to_column(rating).cast("double") - _to_column(prediction)


def squared_error(
    prediction: Column | str = "prediction", rating: Column | str = "rating"
) -> Column:
    """Return the squared difference between a rating and its prediction."""
    return F.pow(error(prediction, rating), 2)


def rmse(
    prediction: Column | str = "prediction", rating: Column | str = "rating"
) -> Column:
    """Aggregate function: return the root mean squared error, ignoring null predictions."""
    return F.sqrt(F.avg(squared_error(prediction, rating)))


def pooled_rmse(group_rmse: Column | str, group_size: Column | str) -> Column:
    """Aggregate function: combine per-group RMSEs and row counts into an overall RMSE."""
    return F.sqrt(
        F.sum(F.pow(group_rmse, 2) * _to_column(group_size)) / F.sum(group_size)
    )


def mae(
    prediction: Column | str = "prediction", rating: Column | str = "rating"
) -> Column:
    """Aggregate function: return the mean absolute error, ignoring null predictions."""
    return F.avg(F.abs(error(prediction, rating)))


def _add_square(total: Column, x: Column) -> Column:
    return total + x.cast("double") * x


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
